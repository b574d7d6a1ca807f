"""Rejection codes for invoices, in the order they are checked."""

MALFORMED_JSON = "malformed_json"
BAD_NUMBER = "bad_number"
NULL_ITEMS = "null_items"
NULL_ITEM = "null_item"
MISSING_PRODUCT = "missing_product"
MISSING_NAME = "missing_name"

# An invoice with several faults is rejected with the first code of this list.
ERROR_ORDER = [MALFORMED_JSON, BAD_NUMBER, NULL_ITEMS, NULL_ITEM, MISSING_PRODUCT, MISSING_NAME]

# Lines delivered outside a batch folder are set aside with this code, under this batch.
NO_BATCH = "no_batch"
NO_BATCH_ID = -1
