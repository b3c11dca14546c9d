"""Jobs that maintain an SCD Type 2 history of ratings, so that past runs can be replayed.

The output directory holds the keyed table ``periods`` and the ``winners`` table it is derived from.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmkin.operators import timeline
from filmkin.operators.incremental import changed_rows
from filmkin.operators.ratings import RATING_KEY
from filmkin.operators.skew import semi_join_on_key
from filmkin.sources.ledger import Position
from filmkin.sources.store import KeyedTable, Output
from filmkin.sources.tables import conform_to_schema, read_table
from filmkin.workspace import scratch, spill, spill_counted

__all__ = ["rating_timeline", "extend_timeline", "ratings_as_of"]


def rating_timeline(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store every version of each rating with its validity period.

    Returns ``(user_id, movie_id, version, rating, valid_from, valid_to)``, based on
    ``received_at``. Later runs with the same output directory process only new log rows.
    """
    output = Output(spark, output_dir)
    checkpoint = Position(output, read_table(spark, tables_dir, "ratings"))
    periods = extend_timeline(checkpoint.unread(), output.path)
    checkpoint.advance()
    return periods


def extend_timeline(rating_log: DataFrame, output_dir: str) -> DataFrame:
    """Merge rating log rows into the timeline and return all validity periods.

    The merge is idempotent and order-independent: the result equals a full recompute over all rows
    ingested so far. Only changed periods are written, in one atomic write.
    """
    winners, periods = _open_timeline_tables(
        Output(rating_log.sparkSession, output_dir)
    )
    with scratch(rating_log.sparkSession):
        _sync_periods(periods, winners)
        incoming = timeline.winners(conform_to_schema(rating_log, "ratings"))
        if winners.exists():
            incoming = spill(incoming)
            existing = spill(_read_matching_pairs(winners, incoming))
            _replace_rows(
                winners, existing, timeline.winners(existing.unionByName(incoming))
            )
        else:
            winners.replace(incoming)
        _sync_periods(periods, winners)
    return periods.read()


def ratings_as_of(
    spark: SparkSession, output_dir: str, time: datetime | str
) -> DataFrame:
    """Return a point-in-time snapshot of ``(user_id, movie_id, rating)`` from the timeline.

    Rows received exactly at ``time`` are included. A naive timestamp is interpreted as UTC.
    """
    as_of = datetime.fromisoformat(time) if isinstance(time, str) else time
    as_of_utc = as_of.astimezone(UTC).replace(tzinfo=None) if as_of.tzinfo else as_of
    _, periods = _open_timeline_tables(Output(spark, output_dir))
    return timeline.in_force(
        periods.read(), F.lit(as_of_utc.isoformat()).cast("timestamp_ntz")
    )


def _open_timeline_tables(output: Output) -> tuple[KeyedTable, KeyedTable]:
    winners = output.keyed_table(
        "winners", *RATING_KEY, "received_at", bucket_by="user_id"
    )
    return winners, output.keyed_table(
        "periods", *RATING_KEY, "version", bucket_by="user_id"
    )


def _sync_periods(periods: KeyedTable, winners: KeyedTable) -> None:
    """Apply the latest ``winners`` commit to ``periods``, unless it has already been applied."""
    commit_number = winners.last_number()
    if commit_number <= periods.last_number():
        return
    if not periods.exists():
        periods.replace(timeline.periods(winners.read()))
        return
    changes = winners.read_part(commit_number)
    recomputed = timeline.periods(spill(_read_matching_pairs(winners, changes)))
    _replace_rows(
        periods,
        spill(_read_matching_pairs(periods, changes)),
        recomputed,
        commit_number,
    )


def _read_matching_pairs(table: KeyedTable, keys_df: DataFrame) -> DataFrame:
    join_key = F.struct(*RATING_KEY).alias("pair")
    candidates = table.read_for(keys_df).select("*", join_key)
    return semi_join_on_key(candidates, keys_df.select(join_key), "pair").drop("pair")


def _replace_rows(
    table: KeyedTable,
    old_df: DataFrame,
    new_df: DataFrame,
    commit_number: int | None = None,
) -> None:
    """Replace the ``old_df`` rows of ``table`` with ``new_df``.

    The write is skipped if no rows are inserted or updated, unless ``commit_number`` is given.
    """
    new_df = spill(new_df)
    changed, n_changed = spill_counted(
        changed_rows(old_df, new_df, table.key).drop("outcome")
    )
    if n_changed or commit_number is not None:
        table.upsert(
            changed, commit_number, delete=old_df.join(new_df, table.key, "left_anti")
        )
