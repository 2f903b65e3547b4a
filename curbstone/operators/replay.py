"""Resolve rollbacks that target a version created in the same batch.

Upserts, and rollbacks to stored versions, can be numbered with window functions. In-batch
rollbacks cannot: the target's existence and content depend on the outcome of every earlier
request, and in turn determine whether the next upsert is a no-op. Spark therefore sorts a narrow
projection of the affected records' requests, and tasks replay them sequentially.

If a record has too many requests for one task, window functions first resolve those that no
in-batch rollback can affect. Rollbacks are then joined to targets whose version number is now
known, which lets the next pass resolve more. Only the unresolved requests and the versions they
may reference are replayed. The replay runs in slices of bounded size, one Spark job per slice,
and each slice receives only the earlier versions it references.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstone import runtime
from curbstone.operators.lookup import Lookup, update_matched
from curbstone.operators.running import (
    following,
    previous,
    rows_before,
    sum_before,
    with_running_aggregates,
)
from curbstone.operators.versioning import Dimension

REQUEST_ORDER = ("requested_at", "request_id")

# A record's state is its current version number and signature. Signatures are strings that are
# equal if and only if the attributes are. The version number excludes ``settled_versions``.
_STATE_COLUMNS = ("version", "current_signature")
# The requested content and its signature. Both are null for a rollback with an unresolved target.
_CONTENT_COLUMNS = ("content", "signature")
# When each rollback depends on the previous one, a pass resolves only one and replay is far faster.
# Fall back to replay after this many passes that each shorten it by less than 10%.
_SLOW_PASSES = 3


def resolve_rollback_targets(
    requests_df: DataFrame, dimension: Dimension, max_requests: int
) -> DataFrame:
    """Return the ``request_id`` and target ``content`` of each rollback whose target exists.

    `requests_df` must already be matched to records, with ``restores`` flagging the rollbacks and
    at most `max_requests` requests per ``record``.
    """

    def build_signature(content: Column) -> Column:
        return F.when(content.isNotNull(), F.to_json(dimension.comparable(content)))

    requested_content = F.when(F.col("restores"), F.col("named_content")).otherwise(
        dimension.content()
    )
    calls = requests_df.select(
        "record",
        *REQUEST_ORDER,
        "restores",
        "target_version",
        F.to_json(requested_content).alias("content"),
        build_signature(requested_content).alias("signature"),
        F.coalesce("current_version", F.lit(0)).alias("version"),
        build_signature(F.col("current_content")).alias("current_signature"),
        F.lit(False).alias("opens"),
        F.lit(0).cast("bigint").alias("settled_versions"),
    )
    spark = requests_df.sparkSession
    resolved_df = calls.limit(0)
    if max_requests > runtime.get_max_group_rows(spark):
        resolved_df, calls, max_requests = _resolve_in_passes(calls, max_requests)
    offsets = range(0, max_requests, runtime.get_max_replay_rows(spark))
    replayed_df = (
        _walk(calls) if len(offsets) <= 1 else _replay_in_slices(calls, offsets)
    )
    rollbacks_df = (
        replayed_df.unionByName(resolved_df)
        .where("restores AND opens")
        .select("request_id", "content")
    )
    content = F.from_json("content", requests_df.schema["named_content"].dataType)
    return rollbacks_df.distinct().withColumn("content", content)


def _resolve_in_passes(
    calls: DataFrame, max_requests: int
) -> tuple[DataFrame, DataFrame, int]:
    """Resolve requests iteratively with window functions to shorten the replay.

    Return the requests known to create a version, the requests left to replay, and the maximum
    number left to replay for any one record.
    """
    columns, slow_passes = calls.columns, 0
    while True:
        classified_df = runtime.materialize(_classify_requests(calls))
        remaining_df = runtime.checkpoint(
            _select_relevant_requests(classified_df, columns)
        )
        counts_df = remaining_df.groupBy("record").count()
        previous_max = max_requests
        max_requests = counts_df.agg(F.zeroifnull(F.max("count"))).first()[0]
        slow_passes += max_requests > 0.9 * previous_max
        if (
            max_requests <= runtime.get_max_group_rows(calls.sparkSession)
            or slow_passes == _SLOW_PASSES
        ):
            return (
                classified_df.where("opens").select(*columns),
                remaining_df,
                max_requests,
            )
        calls = _with_known_targets(classified_df).select(*columns)


def _with_known_targets(classified_df: DataFrame) -> DataFrame:
    """Join rollbacks to targets with a known version number; drop those that cannot match."""
    join_keys = ["record", "target_version"]
    min_version = F.col("version") + F.col("settled_versions")
    is_unresolved_rollback = F.col("in_doubt") & F.col("restores")
    # This also drops rollbacks whose known target is only created by a later request.
    calls = classified_df.where(
        ~is_unresolved_rollback
        | (F.col("target_version") <= min_version + F.col("doubts"))
    )
    targets_df = classified_df.where("opens AND doubts = 0").select(
        "record",
        min_version.alias("target_version"),
        F.struct(*_CONTENT_COLUMNS).alias("target"),
    )
    # With its content set and its target cleared, a rollback behaves like one to a stored version.
    updates = {name: F.col("target")[name] for name in _CONTENT_COLUMNS} | {
        "target_version": F.lit(None)
    }
    return update_matched(
        calls, Lookup.stored(targets_df), join_keys, updates, is_unresolved_rollback
    )


def _select_relevant_requests(
    classified_df: DataFrame, columns: list[str]
) -> DataFrame:
    """Return unresolved requests and the resolved versions they may target or be compared with."""
    # Each earlier unresolved request may increase a resolved version's number by one.
    min_version = F.col("version") + F.col("settled_versions")
    versions_df = classified_df.where("opens").withColumns(
        {"number": min_version, "is_target": F.lit(False)}
    )
    targets_df = classified_df.where("in_doubt AND restores").select(
        "record",
        F.col("target_version").alias("number"),
        F.lit(True).alias("is_target"),
    )
    with_next_target_df = with_running_aggregates(
        versions_df.unionByName(targets_df.distinct(), allowMissingColumns=True),
        ["record"],
        ["number", "is_target"],
        {"next_target": following(F.when(F.col("is_target"), F.col("number")))},
    )
    required_df = with_next_target_df.where(
        "opens AND (doubt_follows OR next_target <= number + doubts)"
    )
    return (
        classified_df.where("in_doubt")
        .select(*columns)
        .union(required_df.select(*columns))
    )


def _classify_requests(calls: DataFrame) -> DataFrame:
    """Return the requests that are unresolved or create a version regardless of earlier rollbacks.

    A request is unresolved (``in_doubt``) if it is a rollback to a version higher than any stored
    one, or the upsert that directly follows such a rollback.
    """
    is_rollback = F.col("restores")
    signature = F.col("signature")
    previous_state = F.col("last")
    targets_new_version = is_rollback & (
        F.zeroifnull("target_version") > F.col("version")
    )
    next_state = F.struct(targets_new_version.alias("unknown"), signature)
    is_unresolved = targets_new_version | (
        ~is_rollback & previous_state["unknown"].eqNullSafe(True)
    )
    is_changed = ~signature.eqNullSafe(
        F.coalesce(previous_state["signature"], "current_signature")
    )
    creates_version = (
        ~is_unresolved & signature.isNotNull() & (is_rollback | is_changed)
    )
    tracked_df = with_running_aggregates(
        calls,
        ["record"],
        REQUEST_ORDER,
        {
            "last": previous(
                F.when(targets_new_version | signature.isNotNull(), next_state)
            )
        },
        {
            "opened": sum_before(creates_version.cast("int")),
            "doubts": sum_before(is_unresolved.cast("int")),
            "doubt_follows": following(
                F.when(is_unresolved | creates_version, is_unresolved)
            ),
        },
    )
    resolved_count = F.col("opened") + creates_version.cast("int")
    classified_df = tracked_df.withColumns(
        {
            "in_doubt": is_unresolved,
            "opens": creates_version,
            "settled_versions": resolved_count,
        }
    )
    return classified_df.where("in_doubt OR opens").drop("last", "opened")


def _walk(calls: DataFrame) -> DataFrame:
    """Replay requests in order, filling in each one's outcome and the resulting record state."""
    input_cols = ("record", "restores", "target_version", "opens", "settled_versions")
    output_cols = ("opens", *_CONTENT_COLUMNS, *_STATE_COLUMNS)

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_record = None
        for batch in batches:
            outcomes = []
            rows = zip(
                *(
                    batch[name].to_pylist()
                    for name in (*input_cols, *_CONTENT_COLUMNS, *_STATE_COLUMNS)
                )
            )
            for (
                record,
                is_rollback,
                target_version,
                is_resolved,
                resolved_count,
                content,
                signature,
                *initial_state,
            ) in rows:
                if record != last_record:
                    last_record, content_by_version = record, {}
                    version, current_signature = initial_state
                if is_rollback:
                    content, signature = content_by_version.get(
                        target_version, (content, signature)
                    )
                creates_version = is_resolved or (
                    content is not None
                    if is_rollback
                    else signature != current_signature
                )
                if creates_version:
                    version = version + (not is_resolved)
                    current_signature = signature
                    content_by_version[version + resolved_count] = content, signature
                outcomes.append(
                    (creates_version, content, signature, version, current_signature)
                )
            for name, values in zip(output_cols, zip(*outcomes)):
                field = batch.schema.field(name)
                field_index = batch.schema.get_field_index(name)
                batch = batch.set_column(
                    field_index, field, pa.array(values, field.type)
                )
            yield batch

    sorted_df = calls.repartition("record").sortWithinPartitions(
        "record", *REQUEST_ORDER
    )
    return sorted_df.mapInArrow(replay_partition, calls.schema)


def _replay_in_slices(calls: DataFrame, offsets: range) -> DataFrame:
    """Replay the slice at each of `offsets` in order, writing results to shared scratch storage."""
    spark = calls.sparkSession
    scratch_path = runtime.new_scratch_path(spark)
    ranked_df = with_running_aggregates(
        calls, ["record"], REQUEST_ORDER, {"rank": rows_before()}
    )
    sliced_df = ranked_df.withColumn(
        "offset", F.col("rank") - F.col("rank") % offsets.step
    )
    sliced_df.drop("rank").write.partitionBy("offset").parquet(f"{scratch_path}/calls")

    def read_scratch(path: str) -> DataFrame:
        return (
            spark.read.schema(calls.schema)
            .parquet(f"{scratch_path}/{path}")
            .drop("offset")
        )

    for offset in offsets:
        slice_df = read_scratch(f"calls/offset={offset}")
        if offset:
            slice_df = _with_replayed_targets(slice_df, read_scratch("walked"))
            slice_df = _resume_from_last_slice(
                slice_df, read_scratch(f"walked/offset={offset - offsets.step}")
            )
        _walk(slice_df).write.parquet(f"{scratch_path}/walked/offset={offset}")
    return read_scratch("walked")


def _resume_from_last_slice(calls: DataFrame, last_slice_df: DataFrame) -> DataFrame:
    """Initialize each record's state from its final state in the previous slice."""
    final_state = F.max_by(F.struct(*_STATE_COLUMNS), F.struct(*REQUEST_ORDER))
    final_states_df = last_slice_df.groupBy("record").agg(final_state.alias("end"))
    updates = {name: F.col("end")[name] for name in _STATE_COLUMNS}
    return update_matched(calls, Lookup.computed(final_states_df), ["record"], updates)


def _with_replayed_targets(calls: DataFrame, replayed_df: DataFrame) -> DataFrame:
    """Fill in the content of each rollback whose target was created in an earlier slice."""
    join_keys = ["record", "target_version"]
    target_keys = Lookup.computed(calls.where("restores").select(*join_keys).distinct())
    version_number = F.col("version") + F.col("settled_versions")
    versions_df = replayed_df.where("opens").select(
        "record",
        version_number.alias("target_version"),
        F.struct(*_CONTENT_COLUMNS).alias("target"),
    )
    targets = Lookup.computed(target_keys.join_to(versions_df, join_keys, "left_semi"))
    updates = {name: F.col("target")[name] for name in _CONTENT_COLUMNS}
    return update_matched(calls, targets, join_keys, updates, F.col("restores"))
