"""Table names, data types and schemas shared across jobs."""

MONEY_TYPE = "decimal(18,6)"
MONEY_TOTAL_TYPE = "decimal(28,6)"
RATE_TYPE = "decimal(18,8)"

FX_QUOTES = "raw_fx_rates_hourly"
STAGED_ADS = "staged_ads"
STORED_DIM_TIME = "stored_dim_time"
TOPIC_MESSAGES = "topic_messages"
CSV_FILES = "csv_files"
FEED_CORRECTIONS = "feed_corrections"
TRAFFIC_REVIEWS = "traffic_reviews"
UNIFIED_ADS = "unified_ads"
ADS_QUARANTINE = "ads_quarantine"

STATUS_TOPIC = "ad_pipeline_status"
LIFECYCLE_TOPIC = "ad_lifecycle_events"
TOPICS = (STATUS_TOPIC, LIFECYCLE_TOPIC)

# Ad ids are not unique across platforms, so ads use a composite key.
AD_KEY = ("platform", "ad_id")
COUNT_COLUMNS = ("impressions", "clicks", "video_views")
METRIC_COLUMNS = ("impressions", "clicks", "spend", "video_views")

# pipeline_status is a record's processing state; ad_lifecycle_status is the ad's delivery state.
UNIFIED_TYPES = {
    "ad_id": "string",
    "platform": "string",
    "timestamp_utc": "timestamp_ntz",
    "impressions": "bigint",
    "clicks": "bigint",
    "spend": MONEY_TYPE,
    "currency": "string",
    "pipeline_status": "string",
    "ad_lifecycle_status": "string",
    "video_views": "bigint",
    "device_type": "string",
}
UNIFIED_COLUMNS = tuple(UNIFIED_TYPES)
UNIFIED_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in UNIFIED_TYPES.items()
)

MESSAGE_SCHEMA = "msg_key binary, msg_value binary, topic string, msg_partition int, msg_offset bigint, arrived_at timestamp_ntz"
# A topic has no ordering guarantee across partitions, so these columns define arrival order.
ARRIVAL_ORDER = ("arrived_at", "msg_partition", "msg_offset")

UPLOAD_SCHEMA = "file_path string, landed_at timestamp_ntz, content string"
