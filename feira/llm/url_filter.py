"""Point-in-time filtering of captured URLs against the blocklists and allowlists in effect at fetch time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.operators.ordering import with_running_aggregates
from feira.operators.salting import auto_salted_join
from feira.operators.sizing import find_hot_groups, materialize_unless_small
from feira.sources.scratch import materialize_with_metrics

# In ascending precedence, used to break ties between entries with the same list, pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

# Captures the host and path of a lowercased URL. Scheme, user, port, query and fragment are optional and ignored.
_URL_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"

# Sentinel later than any real timestamp, in microseconds.
_MAX_TIMESTAMP = 2**63 - 1


def build_validity_intervals(entries_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity intervals from ``entries_df`` (list_name, pattern, action, effective_at).

    A pattern is a host, which also matches subdomains, and an optional path, which also matches subpaths. A block or
    allow entry is valid over [``valid_from``, ``valid_to``), where ``valid_to`` is the timestamp of the list's next
    entry for that pattern, such as a removal, or null if there is none. An undated entry has a null (unbounded)
    ``valid_from``. A null list name becomes an empty string. Entries with no host or an unknown action are ignored.
    """
    parsed_df = entries_df.select(
        F.coalesce("list_name", F.lit("")).alias("list_name"),
        *_parse_url(F.col("pattern")),
        F.array_position(F.lit(list(ACTIONS)), F.col("action")).alias("rank"),
        F.col("effective_at").cast("timestamp").alias("valid_from"),
    )
    events_df = materialize_unless_small(
        parsed_df.where("rank > 0 AND size(labels) > 0")
        .groupBy(
            "list_name",
            _build_pattern(F.col("labels"), F.col("segments")).alias("pattern"),
            "valid_from",
        )
        .agg(
            F.element_at(F.lit(list(ACTIONS)), F.max("rank").cast("int")).alias(
                "action"
            )
        )
    )
    key_cols = ["list_name", "pattern"]
    # In descending time order, the running maximum of the negated timestamp identifies the next entry.
    negated_ts = {"next": -F.unix_micros("valid_from")}
    intervals_df = with_running_aggregates(
        events_df,
        key_cols,
        [F.desc_nulls_last("valid_from")],
        find_hot_groups(events_df, key_cols),
        maxima=negated_ts,
    )
    valid_to = F.timestamp_micros(-F.col("next")).alias("valid_to")
    return intervals_df.where("action != 'remove'").select(
        *key_cols, "action", "valid_from", valid_to
    )


def filter_captures(
    captures_df: DataFrame, entries_df: DataFrame, *, intervals_per_slot: int = 16
) -> DataFrame:
    """Flag each capture (url, fetched_at) using the entries valid at fetch time (see :func:`build_validity_intervals`).

    The most specific pattern takes precedence: longest host, then longest path. Ties go to block entries, then to the
    list name that sorts last. Adds ``n_active`` (the number of matching entries), the winning entry's ``list_name``,
    ``pattern``, ``action`` and ``valid_from``, and a ``kept`` flag. Existing columns with these names are overwritten;
    all others are preserved.

    Case, percent-encoding and dot segments are normalised, and URL length is unlimited. A null or hostless URL matches
    nothing and is kept. A capture without a timestamp uses the lists' latest state. Duplicate rows are preserved.
    """
    depth_exprs = {
        "labels": F.max(F.size(F.split(F.substring_index("pattern", "/", 1), r"\."))),
        "segments": F.max(F.size(F.split("pattern", "/")) - 1),
    }
    intervals_df, max_depths = materialize_with_metrics(
        build_validity_intervals(entries_df),
        *(
            F.coalesce(depth, F.lit(1)).alias(name)
            for name, depth in depth_exprs.items()
        ),
    )
    fetch_ts = F.coalesce(
        F.unix_micros(F.col("fetched_at").cast("timestamp")), F.lit(_MAX_TIMESTAMP)
    ).alias("at")
    lookups_df = (
        captures_df.select("url", fetch_ts)
        .distinct()
        .select("url", "at", *_parse_url(F.col("url")))
        .where("size(labels) > 0")
    )
    # Nothing deeper than the deepest entry can match, so cap the depth to bound the fan-out for long URLs.
    depth_limits = {
        part: F.least(F.size(part), F.lit(depth)) for part, depth in max_depths.items()
    }
    lookups_df = (
        lookups_df.withColumn(
            "hosts", F.explode(F.sequence(F.lit(1), depth_limits["labels"]))
        )
        .withColumn("steps", F.explode(F.sequence(F.lit(0), depth_limits["segments"])))
        .withColumn(
            "pattern",
            _build_pattern(
                F.slice("labels", -F.col("hosts"), "hosts"),
                F.slice("segments", 1, "steps"),
            ),
        )
    )
    active_df = _as_of_join(
        lookups_df.drop("labels", "segments"), intervals_df, intervals_per_slot
    )
    best_match = F.max(
        F.struct("hosts", "steps", "action", "list_name", "pattern", "valid_from")
    )
    matches_df = materialize_unless_small(
        active_df.groupBy("url", "at").agg(
            F.count("*").alias("n_active"), best_match.alias("entry")
        )
    )

    joined_df = auto_salted_join(
        captures_df.select("url", fetch_ts, F.struct("*").alias("row")),
        matches_df,
        ["url", "at"],
        "left",
    )
    columns = {name: F.col("row")[name] for name in captures_df.columns} | {
        "n_active": F.coalesce("n_active", F.lit(0)),
        **{
            name: F.col("entry")[name]
            for name in ("list_name", "pattern", "action", "valid_from")
        },
        "kept": ~F.col("entry.action").eqNullSafe("block"),
    }
    return joined_df.select(*(column.alias(name) for name, column in columns.items()))


def _as_of_join(
    lookups_df: DataFrame, intervals_df: DataFrame, intervals_per_slot: int
) -> DataFrame:
    """Join each lookup to the intervals for its ``pattern`` that contain its ``at`` timestamp.

    The history of a pattern with many intervals is binned into equal-width time slots, which are part of the join key.
    Each lookup is therefore compared only with nearby intervals, and lookups for a hot host are salted across tasks.
    """
    start = F.unix_micros("valid_from")
    end = F.unix_micros("valid_to")
    stats_df = intervals_df.groupBy("pattern").agg(
        F.ceil(F.count("*") / intervals_per_slot).alias("slots"),
        F.min(start).alias("earliest"),
        F.max(start).alias("latest"),
    )
    stats_df = materialize_unless_small(stats_df)

    def get_slot(ts: Column) -> Column:
        fraction = F.try_divide(
            F.least(ts, "latest") - F.col("earliest"),
            F.col("latest") - F.col("earliest") + 1,
        )
        return F.greatest(F.floor(fraction * F.col("slots")), F.lit(0))

    slot_range = F.sequence(
        get_slot(F.coalesce(start, "earliest")), get_slot(F.coalesce(end, "latest"))
    )
    binned_intervals_df = auto_salted_join(intervals_df, stats_df, ["pattern"])
    binned_intervals_df = binned_intervals_df.select(
        *intervals_df.columns, F.explode(slot_range).alias("slot")
    )
    binned_lookups_df = auto_salted_join(lookups_df, stats_df, ["pattern"]).select(
        *lookups_df.columns, get_slot(F.col("at")).alias("slot")
    )
    is_active = F.coalesce(start <= F.col("at"), F.lit(True)) & F.coalesce(
        F.col("at") < end, F.lit(True)
    )
    return auto_salted_join(
        materialize_unless_small(binned_lookups_df),
        binned_intervals_df,
        ["pattern", "slot"],
    ).where(is_active)


def _parse_url(url: Column) -> tuple[Column, Column]:
    """Parse a URL into host ``labels`` and normalised path ``segments``."""

    def extract_component(group: int) -> Column:
        raw = F.regexp_extract(
            F.replace(F.lower(url), F.lit("\\"), F.lit("/")), _URL_PATTERN, group
        )
        return F.lower(
            F.coalesce(F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B"))), raw)
        )

    def resolve_segment(path: Column, segment: Column) -> Column:
        parent = F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(0)))
        child = F.array_append(path, segment)
        return (
            F.when(segment == "..", parent)
            .when(segment.isin("", "."), path)
            .otherwise(child)
        )

    segments = F.aggregate(
        F.split(extract_component(2), "/"),
        F.array().cast("array<string>"),
        resolve_segment,
    )
    return F.array_remove(F.split(extract_component(1), r"\."), "").alias(
        "labels"
    ), segments.alias("segments")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)
