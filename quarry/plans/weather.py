"""Weather jobs over ``storm_readings`` and the fixed ``stations`` list.

Readings may be delivered twice (same ``reading_id``, same values) and may arrive
weeks after they were observed. One station holds about an eighth of all
readings, so per-station work aggregates partially before its shuffle, and the
station list -- a fixed lookup table -- is small enough for Spark to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from quarry.functions.dates import month_key
from quarry.operators.aggregates import (
    avg_by_key,
    collect_set_by_key,
    fold_by_key,
    group_by_expression,
    parity,
)
from quarry.operators.cleaning import dedup_by_key
from quarry.operators.relational import join_broadcast_lookup
from quarry.operators.sets import intersect_distinct
from quarry.operators.spatial import nearest
from quarry.operators.sketches import approx_median_by_key
from quarry.plans.common import output_path, unique_table
from quarry.session import load
from quarry.sources.catalog import table_save_overwrite
from quarry.sources.files import scan_json, scan_multichar_delimited
from quarry.sources.sinks import sink_json

STORM_SCHEMA = StructType([
    StructField("reading_id", LongType()),
    StructField("station_id", LongType()),
    StructField("latitude", FloatType()),
    StructField("longitude", FloatType()),
    StructField("obs_date", DateType()),
    StructField("wind_direction", StringType()),
    StructField("wind_speed", IntegerType()),
    StructField("wind_gusts", IntegerType()),
    StructField("visibility", StringType()),
    StructField("temperature", IntegerType()),
    StructField("dew_point", LongType()),
    StructField("air_pressure", LongType()),
    StructField("arrival_ts", TimestampNTZType()),
    StructField("source_file", StringType()),
])

# Deliveries of the second weather feed; a reading may be delivered several times.
DELIVERY_SCHEMA = StructType([
    StructField("delivery_id", LongType()),
    StructField("reading_id", LongType()),
    StructField("station_id", LongType()),
    StructField("obs_date", DateType()),
    StructField("temperature", IntegerType()),
    StructField("wind_speed", IntegerType()),
    StructField("delivered_ts", TimestampNTZType()),
    StructField("delivery_file", StringType()),
])

STATION_SCHEMA = StructType([
    StructField("station_id", LongType()),
    StructField("call_number", StringType()),
    StructField("latitude", FloatType()),
    StructField("longitude", FloatType()),
    StructField("elevation", FloatType()),
    StructField("state", StringType()),
    StructField("station_name", StringType()),
])


def readings(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "storm_readings")


def stations(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "stations")


def distinct_readings(df: DataFrame) -> DataFrame:
    """One row per reading id; repeats of a reading are identical."""
    return dedup_by_key(df, ["reading_id"])


# --- deduplication -------------------------------------------------------------------------

def dedup_storm_readings(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Remove repeated readings (late ones kept) and store them as a table, read back by name."""
    table = table or unique_table("storm_readings_dedup")
    cols = [f.name for f in STORM_SCHEMA.fields]
    # Copies are equal in every column, so whole rows can be hashed; by id alone Spark would sort them.
    return table_save_overwrite(readings(spark, root).select(*cols).distinct(), table)


DEDUP_STORM_READINGS_SQL = """
SELECT DISTINCT * FROM storm_readings
"""


# --- per-station aggregates ----------------------------------------------------------------

def late_storm_arrivals(spark: SparkSession, root: str, late_hours: int = 48) -> DataFrame:
    """Per station: distinct readings, how many arrived over ``late_hours`` after their day
    began, and the largest delay in whole days."""
    r = distinct_readings(readings(spark, root).select("reading_id", "station_id", "obs_date",
                                                        "arrival_ts"))
    day_start = F.col("obs_date").cast("timestamp_ntz")
    late = F.col("arrival_ts") > day_start + F.expr(f"INTERVAL {int(late_hours)} HOURS")
    return (r.groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.count_if(late).alias("n_late"),
                 F.max(F.datediff(F.to_date("arrival_ts"), F.col("obs_date"))).cast("int")
                 .alias("max_delay_days")))


LATE_STORM_ARRIVALS_SQL = """
WITH d AS (SELECT DISTINCT reading_id, station_id, obs_date, arrival_ts FROM storm_readings)
SELECT station_id, COUNT(*) AS n_readings,
       COUNT(*) FILTER (WHERE arrival_ts > CAST(obs_date AS TIMESTAMP) + INTERVAL 48 HOUR) AS n_late,
       CAST(MAX(CAST(arrival_ts AS DATE) - obs_date) AS INTEGER) AS max_delay_days
FROM d GROUP BY station_id
"""


def daily_station_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Per station and day: distinct readings, lowest/highest temperature, strongest gust."""
    r = distinct_readings(readings(spark, root)
                          .select("reading_id", "station_id", "obs_date", "temperature", "wind_gusts")
                          .where(F.col("station_id").isNotNull()))
    return (r.groupBy("station_id", "obs_date")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.min("temperature").alias("min_temperature"),
                 F.max("temperature").alias("max_temperature"),
                 F.max("wind_gusts").alias("max_gust")))


DAILY_STATION_EXTREMES_SQL = """
WITH d AS (SELECT DISTINCT reading_id, station_id, obs_date, temperature, wind_gusts
           FROM storm_readings WHERE station_id IS NOT NULL)
SELECT station_id, obs_date, COUNT(*) AS n, MIN(temperature) AS min_temperature,
       MAX(temperature) AS max_temperature, MAX(wind_gusts) AS max_gust
FROM d GROUP BY station_id, obs_date
"""


def station_direction_sets(spark: SparkSession, root: str) -> DataFrame:
    """Per station: readings and the sorted set of wind directions exactly as reported."""
    return collect_set_by_key(readings(spark, root), ["station_id"], "wind_direction",
                              name="directions", count_name="n")


STATION_DIRECTION_SETS_SQL = """
SELECT station_id, COUNT(*) AS n,
       COALESCE(list_sort(list_distinct(list(wind_direction) FILTER (WHERE wind_direction IS NOT NULL))),
                []) AS directions
FROM storm_readings GROUP BY station_id
"""


def station_temperature_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per station: count, sum and mean of temperatures -- the state of the average exposed."""
    stats = avg_by_key(readings(spark, root), ["station_id"], "temperature")
    return stats.select("station_id", "n", F.col("total").cast("bigint").alias("total"), "mean")


STATION_TEMPERATURE_STATS_SQL = """
SELECT station_id, COUNT(temperature) AS n, CAST(SUM(temperature) AS BIGINT) AS total,
       AVG(temperature) AS mean
FROM storm_readings GROUP BY station_id
"""


def station_temperature_median_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per station: exact count of temperatures and an approximate median (rank error < 1 %)."""
    med = approx_median_by_key(readings(spark, root), "station_id", "temperature",
                               name="median_temperature")
    return med.select("station_id", "n", F.col("median_temperature").cast("int"))


def stations_active_both_years(spark: SparkSession, root: str, first: int = 2015,
                               second: int = 2019) -> DataFrame:
    """Stations (NULL included) with readings in both years: a distinct intersection."""
    r = readings(spark, root).select("station_id", "obs_date")

    def active(year: int) -> DataFrame:
        lo, hi = f"{year}-01-01", f"{year + 1}-01-01"
        # A range on the date column is pushed into the Parquet scan.
        return r.where((F.col("obs_date") >= F.lit(lo).cast("date"))
                       & (F.col("obs_date") < F.lit(hi).cast("date"))).select("station_id")

    return intersect_distinct(active(first), active(second))


STATIONS_ACTIVE_BOTH_YEARS_SQL = """
SELECT station_id FROM storm_readings WHERE year(obs_date) = 2015
INTERSECT
SELECT station_id FROM storm_readings WHERE year(obs_date) = 2019
"""


# --- joins with the station list ------------------------------------------------------------

def readings_left_join_stations(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with its station's state and name; NULL when the station is unknown."""
    st = stations(spark, root).select("station_id", "state", "station_name")
    r = readings(spark, root).select("reading_id", "station_id")
    return join_broadcast_lookup(r, st, "station_id", "left").select("reading_id", "station_id", "state",
                                                                     "station_name")


READINGS_LEFT_JOIN_STATIONS_SQL = """
SELECT r.reading_id, r.station_id, s.state, s.station_name
FROM storm_readings r LEFT JOIN stations s ON r.station_id = s.station_id
"""


def storm_station_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Readings with their station's details; readings without a listed station drop out."""
    st = stations(spark, root).select("station_id", "call_number", "elevation", "state",
                                      "station_name")
    r = readings(spark, root).select("reading_id", "station_id", "obs_date", "temperature",
                                     "wind_speed")
    joined = join_broadcast_lookup(r, st, "station_id")
    return joined.select("reading_id", "station_id", "obs_date", "temperature", "wind_speed",
                         "call_number", "elevation", "state", "station_name")


STORM_STATION_ENRICH_SQL = """
SELECT r.reading_id, r.station_id, r.obs_date, r.temperature, r.wind_speed,
       s.call_number, s.elevation, s.state, s.station_name
FROM storm_readings r JOIN stations s ON r.station_id = s.station_id
"""


def state_monthly_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature per (normalised state, month) over distinct readings of listed stations.

    The readings are deduplicated first (shuffle on the evenly spread reading id),
    then joined to the broadcast station list inside the same stage, and only
    partial aggregates per (state, month) are shuffled after that.
    """
    r = distinct_readings(readings(spark, root).select("reading_id", "station_id", "obs_date",
                                                        "temperature"))
    st = stations(spark, root).select("station_id", F.upper(F.trim("state")).alias("state"))
    joined = join_broadcast_lookup(r, st, "station_id")
    return (joined.groupBy("state", month_key("obs_date").alias("month"))
            .agg(F.count("temperature").alias("n"), F.avg("temperature").alias("avg_temperature")))


STATE_MONTHLY_TEMPERATURE_SQL = """
WITH d AS (SELECT DISTINCT reading_id, station_id, obs_date, temperature FROM storm_readings)
SELECT upper(trim(s.state)) AS state, strftime(d.obs_date, '%Y-%m') AS month,
       COUNT(d.temperature) AS n, AVG(d.temperature) AS avg_temperature
FROM d JOIN stations s ON d.station_id = s.station_id
GROUP BY 1, 2
"""


# --- the station list -------------------------------------------------------------------------

def station_names_fold_by_length(spark: SparkSession, root: str) -> DataFrame:
    """Per name length (code points): one space, then the names joined in station id order."""
    st = stations(spark, root)
    return fold_by_key(st, F.char_length("station_name").cast("int"), "station_name",
                       F.lit(" "), lambda acc, name: F.concat(acc, name), "station_id",
                       key_name="name_length", name="text")


STATION_NAMES_FOLD_BY_LENGTH_SQL = """
SELECT CAST(length(station_name) AS INTEGER) AS name_length,
       ' ' || string_agg(station_name, '' ORDER BY station_id) AS text
FROM stations GROUP BY 1
"""


def stations_by_parity(spark: SparkSession, root: str) -> DataFrame:
    """Station ids grouped by parity ('even' / 'odd'), sorted."""
    return group_by_expression(stations(spark, root), parity("station_id"), "station_id",
                               key_name="parity", name="station_ids")


STATIONS_BY_PARITY_SQL = """
SELECT CASE WHEN station_id % 2 = 0 THEN 'even' ELSE 'odd' END AS parity,
       list_sort(list(station_id)) AS station_ids
FROM stations GROUP BY 1
"""


def stations_json_export(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the station list as JSON lines and read it back with the declared schema."""
    out_path = out_path or output_path(spark, "stations_json")
    sink_json(stations(spark, root), out_path)
    return scan_json(spark, out_path, STATION_SCHEMA)


STATIONS_JSON_EXPORT_SQL = """
SELECT station_id, call_number, latitude, longitude, elevation, state, station_name FROM stations
"""


def parse_storm_files(spark: SparkSession, path: str) -> DataFrame:
    """Storm readings from text files whose fields are separated by four spaces.

    Fields are taken by position and cast to the reading schema; empty fields are
    NULL; dates are ``yyyy-MM-dd`` and arrival times ISO text with microseconds.
    """
    return scan_multichar_delimited(spark, path, STORM_SCHEMA, sep="    ",
                                    timestamp_format="yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


# --- places and spells -----------------------------------------------------------------------

def readings_nearest_station(spark: SparkSession, root: str) -> DataFrame:
    """Readings that name no listed station, with the listed one nearest to their coordinates.

    Many readings come from the same place, so each place is searched for once. Without any listed
    station, ``nearest_station_id`` and ``distance_km`` are NULL.
    """
    listed = stations(spark, root)
    found = distinct_readings(readings(spark, root).select("reading_id", "station_id", "latitude", "longitude"))
    lost = found.join(listed.select("station_id"), "station_id", "left_anti")
    return lost.join(nearest(lost, listed, "station_id"), ["latitude", "longitude"], "left").select(
        "reading_id", "station_id", F.col("nearest_id").alias("nearest_station_id"), "distance_km")


READINGS_NEAREST_STATION_SQL = """
WITH lost AS (
  SELECT DISTINCT reading_id, station_id, latitude, longitude FROM storm_readings r
  WHERE NOT EXISTS (SELECT 1 FROM stations s WHERE s.station_id = r.station_id)),
places AS (SELECT DISTINCT latitude, longitude FROM lost),
pairs AS (
  SELECT p.latitude, p.longitude, s.station_id,
         2 * 6371.0 * ASIN(SQRT(LEAST(1.0, POW(SIN(RADIANS(s.latitude::DOUBLE - p.latitude::DOUBLE) / 2), 2)
           + COS(RADIANS(p.latitude::DOUBLE)) * COS(RADIANS(s.latitude::DOUBLE))
             * POW(SIN(RADIANS(s.longitude::DOUBLE - p.longitude::DOUBLE) / 2), 2)))) AS km
  FROM places p CROSS JOIN stations s),
best AS (SELECT latitude, longitude, MIN({'km': km, 'id': station_id}) AS b FROM pairs GROUP BY 1, 2)
SELECT reading_id, station_id, b.id AS nearest_station_id, b.km AS distance_km
FROM lost LEFT JOIN best USING (latitude, longitude)
"""


def station_hot_spells(spark: SparkSession, root: str, hot: int = 80) -> DataFrame:
    """Per station: its longest run of calendar days with a temperature of ``hot`` or more, the earliest if several.

    Readings are first reduced to days, by station and day together, so that a busy station is spread
    over all tasks. What is left of a station is one row per hot day at most.
    """
    days = (readings(spark, root).where(F.col("station_id").isNotNull() & (F.col("temperature") >= hot))
            .select("station_id", "obs_date").distinct())
    # Within a run, the day's number grows as fast as its rank.
    rank = F.row_number().over(Window.partitionBy("station_id").orderBy("obs_date"))
    runs = days.withColumn("run", F.date_sub("obs_date", rank)).groupBy("station_id", "run").agg(
        F.count("*").cast("int").alias("n_days"), F.min("obs_date").alias("first_day"), F.max("obs_date").alias("last_day"))
    longest = F.max_by(F.struct("n_days", "first_day", "last_day"), F.struct("n_days", -F.unix_date("first_day")))
    return runs.groupBy("station_id").agg(longest.alias("spell")).select("station_id", "spell.*")


STATION_HOT_SPELLS_SQL = """
WITH d AS (SELECT DISTINCT station_id, obs_date FROM storm_readings WHERE station_id IS NOT NULL AND temperature >= 80),
r AS (SELECT *, obs_date - CAST(ROW_NUMBER() OVER (PARTITION BY station_id ORDER BY obs_date) AS INTEGER) AS run FROM d),
s AS (SELECT station_id, CAST(COUNT(*) AS INTEGER) AS n_days, MIN(obs_date) AS first_day, MAX(obs_date) AS last_day
      FROM r GROUP BY station_id, run)
SELECT station_id, n_days, first_day, last_day FROM s
QUALIFY ROW_NUMBER() OVER (PARTITION BY station_id ORDER BY n_days DESC, first_day) = 1
"""
