"""Column mappings and source tables for the ad platforms' hourly feeds."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from adloom.runtime import run_concurrently
from adloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class FeedSpec:
    """A mapping from canonical fields to a feed's source columns. Define one to conform a new source.

    ``time`` names a timestamp column, or a date column if ``hour`` names a column of hours to add.
    Without a ``zone``, timestamps are UTC unless they include an offset. A field is null if its source
    column is None or missing from the feed. ``other_names`` maps column names to fallback aliases.
    """

    platform: str
    ad: str
    time: str
    lifecycle: str
    hour: str | None = None
    zone: str | None = None
    impressions: str = "impressions"
    clicks: str = "clicks"
    spend: str = "spend"
    views: str | None = None
    currency: str = "currency_code"
    status: str = "pipeline_status"
    device: str | None = None
    spend_in_micros: bool = False
    trim_zone: bool = False
    zone_repairs: Mapping[str, str] = field(default_factory=dict)
    other_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def raw_table(self) -> str:
        return f"raw_{self.platform}_ads_hourly"

    @property
    def clean_table(self) -> str:
        return f"clean_{self.platform}_ads_hourly"

    @property
    def label_columns(self) -> dict[str, str | None]:
        """The source column for each canonical string field."""
        return {
            "ad_id": self.ad,
            "time_text": self.time,
            "zone_text": self.zone,
            "currency": self.currency,
            "pipeline_status": self.status,
            "ad_lifecycle_status": self.lifecycle,
            "device_type": self.device,
        }

    @property
    def metric_columns(self) -> dict[str, str | None]:
        """The source column for each metric."""
        return {
            "impressions": self.impressions,
            "clicks": self.clicks,
            "spend": self.spend,
            "video_views": self.views,
        }

    @property
    def source_columns(self) -> list[str]:
        """The distinct source columns referenced by this spec, including aliases."""
        names = (
            *self.label_columns.values(),
            *self.metric_columns.values(),
            self.hour,
            *self.other_names.values(),
        )
        return list(dict.fromkeys(name for name in names if name))

    def cleaned(self) -> "FeedSpec":
        """Return the spec for this feed after device cleaning."""
        return replace(self, device="device_type")


class Feed(NamedTuple):
    """A feed's batch or streaming DataFrame, paired with its spec."""

    spec: FeedSpec
    rows: DataFrame


# Column mappings for each platform's export.
META = FeedSpec(
    "meta",
    ad="meta_ad_id",
    time="hour_start_local",
    zone="account_timezone",
    zone_repairs={"Asai/Manila": "Asia/Manila"},
    clicks="clicks_all",
    views="video_view_2s",
    currency="currency",
    lifecycle="delivery_status",
    device="device_platform",
)
TIKTOK = FeedSpec(
    "tiktok",
    ad="ad_id",
    time="stat_time_hour",
    spend="cost",
    views="views_2s",
    status="pipe_state",
    lifecycle="ad_status",
    device="device_type",
)
X = FeedSpec(
    "x",
    ad="promoted_tweet_id",
    time="hourly_timestamp_utc",
    spend="billed_charge_local_micro",
    spend_in_micros=True,
    status="pipe_status",
    lifecycle="entity_status",
)
LINKEDIN = FeedSpec(
    "linkedin",
    ad="creative",
    time="timerange_start_utc",
    other_names={"timerange_start_utc": "timeRange_start_utc"},
    spend="spend_local",
    views="video_views",
    lifecycle="lifecycle_status",
)
SNAPCHAT = FeedSpec(
    "snapchat",
    ad="ad_id",
    time="start_time_utc",
    clicks="swipes",
    views="video_views",
    lifecycle="delivery_status",
)
PINTEREST = FeedSpec(
    "pinterest",
    ad="pin_id",
    time="date",
    hour="hour",
    zone="timezone",
    lifecycle="ad_state",
)
YOUTUBE = FeedSpec(
    "youtube",
    ad="ad_id",
    time="segments_date",
    hour="segments_hour",
    zone="account_tz",
    trim_zone=True,
    spend="cost_micros",
    spend_in_micros=True,
    views="views",
    lifecycle="primary_status",
    device="device_category",
)
# Ingested only through CSV uploads, outside the regular loads.
AUDIO = FeedSpec(
    "audio",
    ad="spot_id",
    time="slot_date",
    hour="slot_hour",
    zone="station_tz",
    trim_zone=True,
    impressions="plays",
    clicks="taps",
    spend="charge_micros",
    spend_in_micros=True,
    currency="ccy",
    status="load_state",
    lifecycle="spot_state",
)

ALL_SPECS = (META, TIKTOK, X, LINKEDIN, SNAPCHAT, PINTEREST, YOUTUBE)
DEVICE_SPECS = tuple(spec for spec in ALL_SPECS if spec.device)
ZONE_SPECS = tuple(spec for spec in ALL_SPECS if spec.zone)
PLATFORMS = tuple(spec.platform for spec in ALL_SPECS)
ID_COLUMNS = tuple(dict.fromkeys(spec.ad for spec in (*ALL_SPECS, AUDIO)))


def find_feeds(
    source: Warehouse,
    specs: Iterable[FeedSpec] = ALL_SPECS,
    prefer_cleaned: bool = False,
) -> list[Feed]:
    """Load the feeds available in ``source``, skipping any that are missing."""

    def find_feed(spec: FeedSpec) -> Feed | None:
        cleaned_df = (
            source.find(spec.clean_table) if prefer_cleaned and spec.device else None
        )
        if cleaned_df is not None:
            return Feed(spec.cleaned(), cleaned_df)
        raw_df = source.find(spec.raw_table)
        return None if raw_df is None else Feed(spec, raw_df)

    return [
        feed
        for feed in run_concurrently(
            source.spark, (partial(find_feed, spec) for spec in specs)
        )
        if feed
    ]


def require_feeds(source: Warehouse, specs: Iterable[FeedSpec]) -> list[Feed]:
    """Load the raw feeds, all of which must exist."""
    return [Feed(spec, source.read(spec.raw_table)) for spec in specs]


def stream_feeds(
    source: Warehouse, specs: Iterable[FeedSpec] = ALL_SPECS, **options
) -> list[Feed]:
    """Read each raw feed available in ``source`` as a stream, using its stored schema."""
    return [
        Feed(spec, source.stream(spec.raw_table, **options))
        for spec in specs
        if source.exists(spec.raw_table)
    ]
