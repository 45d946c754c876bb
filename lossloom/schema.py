"""Column names, limits and declared schemas of the claim tables."""

CATEGORICAL = tuple(f"cat{i}" for i in range(1, 117))
CONTINUOUS = tuple(f"cont{i}" for i in range(1, 15))
FEATURES = CATEGORICAL + CONTINUOUS
CLAIM_COLUMNS = ("id", *FEATURES, "loss")

# High-cardinality columns that exceed the tree bin limit. Models exclude them by default.
WIDE_CATEGORICAL = ("cat109", "cat110", "cat112", "cat113", "cat116")
KEPT_CATEGORICAL = tuple(name for name in CATEGORICAL if name not in WIDE_CATEGORICAL)

TREE_BINS = 32
LOSS_BUCKETS = 100
GOAL_MAE = 1100.0
DEFAULT_SEED = 1234

_FEATURE_FIELDS = ", ".join(
    [f"{name} string" for name in CATEGORICAL]
    + [f"{name} double" for name in CONTINUOUS]
)

CSV_LINE_SCHEMA = "line_id bigint, file_name string, line_no int, line_text string"
FEED_SCHEMA = f"message_id bigint, id bigint, sent_at timestamp, received_at timestamp, {_FEATURE_FIELDS}"
SETTLEMENT_SCHEMA = (
    "settlement_id bigint, id bigint, desk string, estimate double, loss double, "
    "settled_at timestamp, received_at timestamp"
)
