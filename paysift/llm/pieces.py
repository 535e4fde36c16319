"""SentencePiece encoding and decoding, using a Viterbi search that reuses results for common word prefixes.

Each task splits a block of texts into words, each with its leading space marker, and sorts the distinct words.
Sorted order is a depth-first traversal of their trie: moving to the next word backtracks to the common prefix,
whose forward scores are still valid, and computes only the remaining suffix. No shuffle is needed.

For a unigram model, the path with the highest total score is selected. BPE scores only rank merges, but a path is
the BPE encoding if and only if every pair of adjacent pieces, encoded in isolation, yields those same two pieces.
Restricting the search to such transitions leaves a single path, whose ids match the SentencePiece library's.
"""

from __future__ import annotations

import math
import os
from array import array
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import sentencepiece_model_pb2 as model_format

from paysift.llm.blocks import (
    BATCH_BYTES,
    split_into_blocks,
    texts_to_bytes,
    broadcast_model,
    iter_slices,
    bytes_to_texts,
    with_computed_column,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece represents a space with this marker. This module uses a literal space in both pieces and texts.
_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0
_MAX_CACHE_ENTRIES = 2**18


class PieceModel:
    """A SentencePiece vocabulary with token ids and scores, plus per-worker caches for the Viterbi search."""

    def __init__(
        self,
        pieces: dict[str, tuple[int, float]],
        byte_ids: list[int],
        token_bytes: list[bytes],
        is_bpe: bool,
    ):
        self._ids = {piece: (piece_id,) for piece, (piece_id, _) in pieces.items()}
        self._scores = {piece: score for piece, (_, score) in pieces.items()}
        self._edges = {
            piece: (piece, -len(piece), score) for piece, score in self._scores.items()
        }
        self._unknown_score = min(self._scores.values(), default=0) - _UNKNOWN_PENALTY
        self._openings = {
            piece[:size] for piece in pieces for size in range(len(piece))
        }
        self._byte_ids = byte_ids
        self._spellings = pa.array([*token_bytes, "�".encode()])
        self._is_bpe = is_bpe
        self._steps, self._pairs = {}, {}

        # If two bytes are never adjacent within a piece or a character, every encoding splits between them.
        self._parts = np.ones((256, 256), bool)
        self._parts[:, 0x80:0xC0] = False
        for byte_pair in {
            pair for piece in pieces for pair in pairwise(piece.encode())
        }:
            self._parts[byte_pair] = False

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        normalized = pc.replace_substring(
            texts.cast(pa.string()).fill_null(""), _SPACE_MARKER, " "
        )
        data, offsets = texts_to_bytes(
            pc.if_else(
                pc.equal(normalized, ""),
                "",
                pc.binary_join_element_wise("", normalized, " "),
            )
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._parts[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = bytes_to_texts(data, boundaries).dictionary_encode()
        order = pc.sort_indices(words.dictionary).to_numpy()
        ids_by_word = self._walk_trie(
            words.dictionary.take(order).to_numpy(zero_copy_only=False)
        )
        encoded = ids_by_word.take(np.argsort(order)).take(words.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(np.searchsorted(boundaries, offsets)), encoded.values
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        return pa.concat_arrays(
            [self._spell(id_lists[rows]) for rows in split_into_blocks(id_lists)]
        )

    def _spell(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        invalid_id = len(self._spellings) - 1
        data, offsets = texts_to_bytes(
            self._spellings.take(
                np.where((ids < 0) | (ids > invalid_id), invalid_id, ids)
            )
        )
        boundaries = offsets[
            np.cumsum([0, *pc.list_value_length(id_lists).fill_null(0).to_numpy()])
        ]
        byte_texts = iter_slices(data.tobytes(), boundaries[:-1], boundaries[1:])
        return pa.array(
            [text.removeprefix(b" ").decode(errors="replace") for text in byte_texts],
            pa.string(),
        )

    def _walk_trie(self, sorted_words: np.ndarray) -> pa.Array:
        """Return each word's token ids. ``path`` holds (extendable suffix, best score, last piece) per prefix."""
        step_cache = self._steps
        pair_cache = self._pairs
        is_bpe = self._is_bpe
        ids, offsets = array("i"), array("i", [0])
        path, prev_word = [("", 0.0, "")], ""
        for word in sorted_words:
            prefix_len = 0
            for character in prev_word[: len(word)]:
                if character != word[prefix_len]:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            for character in word[prefix_len:]:
                suffix = path[-1][0] + character
                suffix, candidates = step_cache.get(suffix) or self._step(suffix)
                best_score, best_piece = -math.inf, None
                for piece, back_offset, score in candidates:
                    _, prev_score, prev_piece = path[back_offset]
                    if prev_score + score > best_score:
                        allowed = not is_bpe or pair_cache.get((prev_piece, piece))
                        if (
                            allowed
                            or allowed is None
                            and self._stay_apart(prev_piece, piece)
                        ):
                            best_score, best_piece = prev_score + score, piece
                path.append((suffix, best_score, best_piece))

            end = len(word)
            while end:
                piece = path[end][2]
                ids.extend(
                    self._ids.get(piece)
                    or [self._byte_ids[byte] for byte in reversed(piece.encode())]
                )
                end -= len(piece)
            ids[offsets[-1] :] = ids[offsets[-1] :][::-1]
            offsets.append(len(ids))
            prev_word = word
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))

    def _step(self, text: str) -> tuple[str, list[tuple[str, int, float]]]:
        """Return the longest suffix of ``text`` extendable to a piece, and candidate last pieces, longest first."""
        suffixes = [text[start:] for start in range(len(text))]
        pieces = [
            suffix for suffix in suffixes if suffix in self._scores or len(suffix) == 1
        ]
        candidates = [
            self._edges.get(piece, (piece, -1, self._unknown_score)) for piece in pieces
        ]
        extendable_suffix = next(
            (suffix for suffix in suffixes if suffix in self._openings), ""
        )
        return _cache_put(self._steps, text, (extendable_suffix, candidates))

    def _stay_apart(self, prev_piece: str, piece: str) -> bool:
        """Check whether BPE merges (highest score first, then leftmost) rebuild both pieces from their characters."""
        symbols = list(prev_piece + piece)
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            merge_idx = scores.index(max(scores))
            if scores[merge_idx] == -math.inf:
                break
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]
        return _cache_put(
            self._pairs,
            (prev_piece, piece),
            symbols == ([prev_piece, piece] if prev_piece else [piece]),
        )


def load_piece_model(path: str | os.PathLike | None = None) -> PieceModel:
    """Load a BPE or unigram model file, by default ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

    The model must be lossless, like the tokenizers of current language models: no normalisation, a dummy space
    prefix, byte fallback for unknown characters, and no user-defined or unused pieces. Otherwise raise ``ValueError``.
    """
    path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    proto = model_format.ModelProto.FromString(path.read_bytes())
    normalizer = proto.normalizer_spec
    trainer = proto.trainer_spec
    pieces, byte_ids, token_bytes = {}, {}, []
    for piece_id, entry in enumerate(proto.pieces):
        if entry.type == entry.NORMAL:
            piece = entry.piece.replace(_SPACE_MARKER, " ")
            pieces[piece] = piece_id, entry.score
            token_bytes.append(piece.encode())
        elif entry.type == entry.BYTE:
            byte = int(entry.piece.strip("<>"), 16)
            byte_ids[byte] = piece_id
            token_bytes.append(bytes([byte]))
        elif entry.type in (entry.CONTROL, entry.UNKNOWN):
            token_bytes.append(b"" if entry.type == entry.CONTROL else "�".encode())
        else:
            raise ValueError(
                f"{path} has the user-defined or unused piece {entry.piece!r}."
            )

    is_lossy = (
        normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
        or len(byte_ids) < 256
    )
    uses_space_prefix = (
        normalizer.add_dummy_prefix
        and normalizer.escape_whitespaces
        and not trainer.treat_whitespace_as_suffix
    )
    if (
        is_lossy
        or not uses_space_prefix
        or trainer.model_type not in (trainer.BPE, trainer.UNIGRAM)
    ):
        raise ValueError(
            f"{path} is not a BPE or unigram model that keeps texts intact."
        )
    return PieceModel(
        pieces,
        [byte_ids[byte] for byte in range(256)],
        token_bytes,
        trainer.model_type == trainer.BPE,
    )


def encode_pieces(
    docs: DataFrame, model: PieceModel, output_col: str = "token_ids"
) -> DataFrame:
    """Add the token ids of ``text`` as ``output_col``, without BOS or EOS. Null or empty text yields an empty list.

    Control token names are encoded as ordinary text. U+2581 is treated as a space, as in the SentencePiece library.
    For unigram models, ties between paths are broken in favour of the longer last piece.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    return with_computed_column(
        docs,
        output_col,
        "array<int>",
        lambda texts: model_bc.value.encode(texts),
        "text",
        BATCH_BYTES,
    )


def decode_pieces(
    df: DataFrame,
    model: PieceModel,
    input_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode the token ids in ``input_col`` into ``output_col``. A null or empty list yields an empty string.

    Control ids are skipped. Null ids, unknown ids and invalid UTF-8 bytes decode to U+FFFD.
    """
    model_bc = broadcast_model(df.sparkSession, model)
    return with_computed_column(
        df, output_col, "string", lambda ids: model_bc.value.decode(ids), input_col
    )


def round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``token_ids`` and a ``round_trip`` flag for whether they decode to the text. Only texts with U+2581 fail."""
    model_bc = broadcast_model(docs.sparkSession, model)

    # Encoding and decoding in one function uses one Python worker per task; chaining two functions would use two.
    def encode_and_verify(texts: pa.Array) -> pa.Array:
        ids = model_bc.value.encode(texts)
        matches_input = pc.equal(
            model_bc.value.decode(ids), texts.cast(pa.string()).fill_null("")
        )
        return pa.StructArray.from_arrays(
            [ids, matches_input], ["token_ids", "round_trip"]
        )

    schema = "struct<token_ids: array<int>, round_trip: boolean>"
    verified = with_computed_column(
        docs, "token_ids", schema, encode_and_verify, "text", BATCH_BYTES
    )
    return verified.withColumns(
        {name: col("token_ids")[name] for name in ("token_ids", "round_trip")}
    )


def _cache_put(cache: dict, key, value):
    if len(cache) >= _MAX_CACHE_ENTRIES:
        cache.clear()
    cache[key] = value
    return value
