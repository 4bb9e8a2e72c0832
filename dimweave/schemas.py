"""Input schemas and the key columns for records, rows and cells."""

CHANGE_LOG_SCHEMA = "seq bigint, arrived_at timestamp, msg_key string, payload string"
RULE_LOG_SCHEMA = "seq bigint, arrived_at timestamp, payload string"
BROKER_RECORD_SCHEMA = (
    "topic string, partition_id bigint, msg_offset bigint, sent_at timestamp, "
    "msg_key binary, payload binary"
)
SOURCE_DUMP_SCHEMA = (
    "seq bigint, source_db string, source_table string, row_json string"
)
CATALOG_SCHEMA = "sink_table string, families array<string>, created_at timestamp"
CELL_SCHEMA = (
    "sink_table string, row_key string, family string, qualifier string, cell_value string, "
    "written_at timestamp"
)

# The five columns of the rule table, in schema order.
RULE_FIELDS = (
    "source_table",
    "sink_table",
    "sink_family",
    "sink_columns",
    "sink_row_key",
)
# Default database and name of the rule table, as they appear in its change events.
RULE_DATABASE = "sync_config"
RULE_TABLE = "sync_rules"

SOURCE_ROW_KEY = ("source_table", "row_key")
STORED_ROW_KEY = ("sink_table", "row_key")
CELL_KEY = (*STORED_ROW_KEY, "family", "qualifier")

# Row keys for windows and grouping. Spark sorts fastest with a high-cardinality column first.
BY_SOURCE_ROW = ("row_key", "source_table")
BY_STORED_ROW = ("row_key", "sink_table")
