"""Shared column names and special column values."""

PAYMENT_ID = "dpt_id"
BUYER = "buyer_id"
SELLER = "seller_id"
AMOUNT = "transaction_amount"
METHOD = "payment_method_name"
PROVIDER = "payment_provider_name"
CREATED_AT = "transaction_created_datetime"
UPDATED_AT = "transaction_updated_datetime"
PROMOTION = "dpt_promotion_id"

COMPANY = "company_id"
COMPANY_TYPE = "company_type_group"
KYC_STATUS = "company_kyc_status_name"
KYB_STATUS = "company_kyb_status_name"
PHONE_FLAG = "company_phone_verified_flag"
EMAIL_FLAG = "company_email_verified_flag"
FRAUD_FLAG = "user_fraud_flag"
BLACKLIST_FLAG = "blacklist_account_flag"
TESTING_FLAG = "testing_account_flag"
REGISTERED_AT = "company_registered_datetime"

PROMOTION_CODE = "promotion_code"
PROMOTION_NAME = "promotion_name"
CASHBACK = "transaction_promo_cashback_amount"

FEE = "total_fee_amount"
DOCUMENT_TYPE = "document_type"

DATE = "transaction_date"

PAIR_KEYS = (BUYER, SELLER)

# Payment columns included in a finding.
PAYMENT_DETAIL_COLUMNS = (PAYMENT_ID, BUYER, SELLER, CREATED_AT, AMOUNT)

# Placeholders that cleaning writes for a missing promotion and for a missing label.
NO_PROMOTION = "no promotion"
UNKNOWN = "unknown"

# Verification statuses as the platform exports them: account frozen, and not validated yet.
FROZEN = "AKUN_DIBEKUKAN"
NOT_VALIDATED = "BELUM_VALIDASI"
