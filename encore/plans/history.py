"""The load history: flat events, freshness and failures per table, and JSON export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.functions import times
from encore.session import fresh_work_dir
from encore.tables import read_table

_COUNTS = "n_row bigint, n_col bigint"


def transformation_history(load_history: DataFrame) -> DataFrame:
    """One row per event of every run, with n_row and n_col parsed from a JSON message."""
    events = load_history.select("run_id", "username", "job_run_date",
                                 F.posexplode("table_history").alias("pos", "e"))
    counts = F.from_json(F.col("e.message"), _COUNTS, {"mode": "PERMISSIVE"})
    return events.select(
        "run_id", (F.col("pos") + 1).cast("int").alias("event_index"), "username", "job_run_date",
        *[F.col("e." + f).alias(f) for f in schemas.LOAD_EVENT.fieldNames()],
        counts["n_row"].alias("n_row"), counts["n_col"].alias("n_col"))


def table_freshness(events: DataFrame) -> DataFrame:
    """Latest successful update per (username, table_name), its row count and the update count.

    Times are compared as local timestamps; on equal times the larger n_row wins. `max` of a
    struct is an ordinary aggregate, so late or out-of-order runs cannot replace a newer one.
    """
    ok = (events.filter(F.col("status") == schemas.STATUS_SUCCESS)
          .withColumn("t", times.parse_local_iso("update_timestamp")))
    return (ok.groupBy("username", "table_name")
            .agg(F.max(F.struct("t", "n_row")).alias("_last"), F.count(F.lit(1)).alias("n_updates"))
            .select("username", "table_name", F.col("_last.t").alias("last_update"),
                    F.col("_last.n_row").alias("n_row"), "n_updates"))


def failed_loads(events: DataFrame) -> DataFrame:
    """Failed events per (username, table_name): count, latest time, its state and message."""
    bad = (events.filter(F.col("status") == schemas.STATUS_FAILED)
           .withColumn("t", times.parse_local_iso("update_timestamp")))
    return (bad.groupBy("username", "table_name")
            .agg(F.count(F.lit(1)).alias("n_failed"), F.max(F.struct("t", "message", "state")).alias("_last"))
            .select("username", "table_name", "n_failed", F.col("_last.t").alias("last_failed"),
                    F.col("_last.state").alias("last_state"), F.col("_last.message").alias("last_message")))


def audit_documents(events: DataFrame) -> DataFrame:
    """The store's load events regrouped as one document per run, events in time order.

    A run holds one event per table it wrote, so each collected list is a handful of rows.
    """
    event = F.struct(*[F.col(f) for f in schemas.LOAD_EVENT.fieldNames()])
    return (events.groupBy("run_id")
            .agg(F.min("update_timestamp").alias("_first"),
                 F.array_sort(F.collect_list(event), lambda a, b: F.when(a["update_timestamp"] < b["update_timestamp"], -1)
                              .when(a["update_timestamp"] > b["update_timestamp"], 1).otherwise(0))
                 .alias("table_history"))
            .select("run_id", F.substring("_first", 1, 10).alias("job_run_date"), "table_history"))


def export_history_json(load_history: DataFrame, folder: str) -> None:
    """Write one JSON document per run: run_id, username, job_run_date and its event list.

    Takes the load-history table or `audit_documents` of a store (which has no username).
    """
    cols = [F.col(c) if c in load_history.columns else F.lit(None).cast("string").alias(c)
            for c in ("run_id", "username", "job_run_date", "table_history")]
    load_history.select(*cols).write.mode("errorifexists").option("ignoreNullFields", "true").json(folder)


def read_history_json(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.LOAD_HISTORY).option("mode", "FAILFAST").json(folder)


def transformation_history_job(spark: SparkSession, tables: str) -> DataFrame:
    return transformation_history(read_table(spark, tables, "load_history"))


def table_freshness_job(spark: SparkSession, tables: str) -> DataFrame:
    return table_freshness(transformation_history(read_table(spark, tables, "load_history")))


def failed_loads_job(spark: SparkSession, tables: str) -> DataFrame:
    return failed_loads(transformation_history(read_table(spark, tables, "load_history")))


def history_json_job(spark: SparkSession, tables: str) -> DataFrame:
    folder = fresh_work_dir(spark, "history-json")
    export_history_json(read_table(spark, tables, "load_history"), folder)
    return read_history_json(spark, folder)


# ---- SQL statements stating the same results over the input tables (DuckDB dialect) ----

_LOCAL_TS = ("CASE WHEN regexp_full_match(update_timestamp, '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?') "
             "THEN try_cast(update_timestamp AS TIMESTAMP) END")

_JSON_OBJECT = "(CASE WHEN json_valid(message) THEN message END)"

TRANSFORMATION_HISTORY_SQL = f"""
SELECT run_id, event_index, username, job_run_date, update_timestamp, event, table_name, status, state, message,
       CASE WHEN json_type({_JSON_OBJECT}) = 'OBJECT'
            THEN try_cast(json_extract({_JSON_OBJECT}, '$.n_row') AS BIGINT) END AS n_row,
       CASE WHEN json_type({_JSON_OBJECT}) = 'OBJECT'
            THEN try_cast(json_extract({_JSON_OBJECT}, '$.n_col') AS BIGINT) END AS n_col
FROM (
  SELECT run_id, CAST(i AS INTEGER) AS event_index, username, job_run_date,
         table_history[i].update_timestamp AS update_timestamp, table_history[i].event AS event,
         table_history[i].table_name AS table_name, table_history[i].status AS status,
         table_history[i].state AS state, table_history[i].message AS message
  FROM (SELECT *, unnest(range(1, len(table_history) + 1)) AS i FROM load_history))
"""

TABLE_FRESHNESS_SQL = f"""
WITH e AS ({TRANSFORMATION_HISTORY_SQL}),
s AS (SELECT *, {_LOCAL_TS} AS t, row_number() OVER (PARTITION BY username, table_name
        ORDER BY {_LOCAL_TS} DESC NULLS LAST, n_row DESC NULLS LAST) AS rk
      FROM e WHERE status = 'success')
SELECT username, table_name, max(t) AS last_update, max(n_row) FILTER (WHERE rk = 1) AS n_row,
       CAST(count(*) AS BIGINT) AS n_updates
FROM s GROUP BY 1, 2
"""

FAILED_LOADS_SQL = f"""
WITH e AS ({TRANSFORMATION_HISTORY_SQL}),
f AS (SELECT *, {_LOCAL_TS} AS t, row_number() OVER (PARTITION BY username, table_name
        ORDER BY {_LOCAL_TS} DESC NULLS LAST, message DESC NULLS LAST, state DESC NULLS LAST) AS rk
      FROM e WHERE status = 'failed')
SELECT username, table_name, CAST(count(*) AS BIGINT) AS n_failed, max(t) AS last_failed,
       max(state) FILTER (WHERE rk = 1) AS last_state, max(message) FILTER (WHERE rk = 1) AS last_message
FROM f GROUP BY 1, 2
"""

HISTORY_JSON_SQL = "SELECT run_id, username, job_run_date, table_history FROM load_history"
