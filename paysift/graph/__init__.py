"""Graph algorithms on the buyer-seller network: components, centrality, distances and clustering.

``edges`` is a simple undirected graph, with the smaller id in ``src`` and the larger in ``dst``. The node id
column is ``company_id``, whether or not the company is registered.
"""
