"""Consumer positions on the ride topic: where groups resume and what they owe.

Commit logs are small next to the topic, but the jobs still aggregate them
with map-side-combinable ``max`` over ordered structs rather than ranking
rows.  Backlogs are counted on bitmaps of the offsets present, so neither the
messages nor their offsets are shuffled or joined with the groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewire.functions import timefn
from ridewire.operators.sizing import broadcast_if_small

RIDE_TOPIC = "test"
BLOCK_OFFSETS = 32_768  # bits in a bitmap of Spark's bitmap functions


def consumer_resume_positions(commits: DataFrame) -> DataFrame:
    """Per group, topic and partition: the newest commit (ties to the larger offset).

    The newest commit wins even when it moved backwards (a rewind).
    Repeated commit rows change nothing: ``max`` ignores repeats.
    """
    newest = commits.groupBy("group_id", "topic", "partition").agg(
        F.max(F.struct("committed_at", "offset")).alias("c")
    )
    return newest.select(
        "group_id",
        "topic",
        "partition",
        F.col("c.offset").alias("offset"),
        F.col("c.committed_at").alias("committed_at"),
    )


def partition_bounds(messages: DataFrame, topic: str = RIDE_TOPIC) -> DataFrame:
    """Per partition of ``topic``: smallest offset and the end offset (largest + 1)."""
    return (
        messages.where(F.col("topic") == F.lit(topic))
        .groupBy("partition")
        .agg(F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("end_offset"))
    )


def _resume_table(
    commits: DataFrame, bounds: DataFrame, groups: DataFrame, topic: str
) -> DataFrame:
    """(group, partition, resume_offset, end_offset): committed position, or the
    partition's first offset when the group never committed there.

    Every group is paired with every partition of the topic; both sides are
    metadata (consumer groups and topic partitions), and the pairing is the
    report itself.
    """
    committed = consumer_resume_positions(commits.where(F.col("topic") == F.lit(topic))).select(
        "group_id", "partition", F.col("offset").alias("committed")
    )
    pairs = broadcast_if_small(groups).crossJoin(bounds)
    return pairs.join(committed, ["group_id", "partition"], "left").select(
        "group_id",
        F.lit(topic).alias("topic"),
        "partition",
        F.coalesce(F.col("committed"), F.col("first_offset")).alias("resume_offset"),
        "end_offset",
    )


def _offset_blocks(messages: DataFrame) -> DataFrame:
    """The distinct offsets of each partition, as one bitmap per block of ``BLOCK_OFFSETS``."""
    place = F.col("offset") + 1  # the bitmap functions number places from 1
    return messages.groupBy("partition", (F.bitmap_bucket_number(place) - 1).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("present")
    )


def _present_from(present: Column, place: Column) -> Column:
    """Offsets in a block's bitmap at or above ``place``."""
    byte = F.call_function("div", place, F.lit(8)).cast("int")
    own = F.conv(F.hex(F.substring(present, byte + 1, F.lit(1))), 16, 10).cast("int")
    rest = F.bitmap_count(F.substring(present, byte + 2, F.lit(BLOCK_OFFSETS // 8)))
    return rest + F.bit_count(F.call_function("shiftright", own, F.pmod(place, F.lit(8)).cast("int")))


def consumer_lag(commits: DataFrame, messages: DataFrame, topic: str = RIDE_TOPIC) -> DataFrame:
    """Per group and partition: resume offset, end offset, lag and unread messages.

    ``unread_messages`` counts distinct offsets at or above the resume
    position.  Each scan task turns its offsets into bitmaps, so the shuffle
    carries 4 KB per block of offsets.  Resume positions then take their place
    among a partition's blocks, and one pass from the end adds up what follows.
    """
    of_topic = messages.where(F.col("topic") == F.lit(topic))
    groups = commits.select("group_id").distinct()
    resume = _resume_table(commits, partition_bounds(messages, topic), groups, topic)
    # a position before offset 0 leaves everything unread
    start = F.greatest(F.col("resume_offset"), F.lit(0))
    marks = resume.withColumn("block", timefn.floor_div(start, BLOCK_OFFSETS))
    rows = marks.unionByName(_offset_blocks(of_topic), allowMissingColumns=True)
    from_end = Window.partitionBy("partition").orderBy(F.desc("block"))
    later = F.sum(F.bitmap_count("present")).over(from_end.rangeBetween(Window.unboundedPreceding, -1))
    own = F.max("present").over(Window.partitionBy("partition", "block"))
    counted = rows.withColumn("later", later).withColumn("own", own).where(F.col("topic").isNotNull())
    within = _present_from(F.col("own"), F.pmod(start, F.lit(BLOCK_OFFSETS)))
    return counted.select(
        "group_id",
        "topic",
        "partition",
        "resume_offset",
        "end_offset",
        (F.col("end_offset") - F.col("resume_offset")).alias("lag"),
        (F.coalesce("later", F.lit(0)) + F.coalesce(within, F.lit(0))).cast("bigint").alias("unread_messages"),
    )


def unread_messages(
    commits: DataFrame, messages: DataFrame, group: str = "session-app", topic: str = RIDE_TOPIC
) -> DataFrame:
    """Messages of ``topic`` that ``group`` has still to read after a stop.

    One row per (partition, offset) at or above the group's resume position
    (its newest commit, else the partition's earliest offset).
    """
    committed = consumer_resume_positions(
        commits.where((F.col("group_id") == F.lit(group)) & (F.col("topic") == F.lit(topic)))
    ).select("partition", F.col("offset").alias("resume_offset"))
    rows = messages.where(F.col("topic") == F.lit(topic))
    kept = rows.join(broadcast_if_small(committed), "partition", "left").where(
        F.col("resume_offset").isNull() | (F.col("offset") >= F.col("resume_offset"))
    )
    return kept.dropDuplicates(["partition", "offset"]).select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

CONSUMER_RESUME_POSITIONS_SQL = """
WITH d AS (SELECT DISTINCT group_id, topic, "partition", "offset", committed_at FROM offset_commits),
r AS (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                               ORDER BY committed_at DESC, "offset" DESC) AS rn
  FROM d
)
SELECT group_id, topic, "partition", "offset", committed_at FROM r WHERE rn = 1
"""

CONSUMER_LAG_SQL = f"""
WITH rp AS ({CONSUMER_RESUME_POSITIONS_SQL}),
b AS (
  SELECT "partition", min("offset") AS first_offset, max("offset") + 1 AS end_offset
  FROM topic_messages WHERE topic = 'test' GROUP BY "partition"
),
g AS (SELECT DISTINCT group_id FROM offset_commits),
p AS (
  SELECT g.group_id, b."partition", coalesce(rp."offset", b.first_offset) AS resume_offset, b.end_offset
  FROM g CROSS JOIN b
  LEFT JOIN rp ON rp.group_id = g.group_id AND rp."partition" = b."partition" AND rp.topic = 'test'
),
o AS (SELECT DISTINCT "partition", "offset" FROM topic_messages WHERE topic = 'test')
SELECT p.group_id, 'test' AS topic, p."partition", p.resume_offset, p.end_offset,
       p.end_offset - p.resume_offset AS lag,
       (SELECT count(*) FROM o WHERE o."partition" = p."partition" AND o."offset" >= p.resume_offset) AS unread_messages
FROM p
"""

UNREAD_MESSAGES_SQL = """
WITH rp AS (
  SELECT "partition", "offset" AS resume_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY "partition" ORDER BY committed_at DESC, "offset" DESC) AS rn
    FROM offset_commits WHERE group_id = 'session-app' AND topic = 'test'
  ) WHERE rn = 1
),
m AS (
  SELECT DISTINCT ON ("partition", "offset") key, value, topic, "partition", "offset", "timestamp", timestampType
  FROM topic_messages WHERE topic = 'test'
)
SELECT m.* FROM m LEFT JOIN rp USING ("partition")
WHERE rp.resume_offset IS NULL OR m."offset" >= rp.resume_offset
"""
