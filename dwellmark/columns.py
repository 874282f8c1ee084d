"""Column names, session keys and defaults shared across the library."""

# The five string columns of an event, in file order.
EVENT_COLUMNS = ("category", "product", "user_id", "event_time", "event_type")

# Timestamps in integer epoch seconds. Session start and end are both inclusive.
EVENT_TS_COL = "event_ts"
SESSION_START_COL = "session_start_ts"
SESSION_END_COL = "session_end_ts"

# Standard session keys. Key order determines the order of the components in a session id.
VISIT_KEYS = ("user_id",)
CATEGORY_KEYS = ("user_id", "category")
PRODUCT_KEYS = ("user_id", "category", "product")

# Maximum inactivity gap within a session (inclusive). A longer gap starts a new session.
GAP_SECONDS = 300

# Events in the same second are sorted by these columns, in binary order with nulls first.
TIE_BREAK_COLUMNS = ("product", "event_type")

PAGE_OPEN = "page_open"
STOCK_QUERY = "stock_query"
CART_ADD = "cart_add"
