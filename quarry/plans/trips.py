"""Trip analytics: rule-based cleaning of taxi and for-hire trips, metrics and reports.

Cleaning presets differ on purpose - each reproduces one rule set:

* green     - flag to 0/1; needs both zones, distance and total;
              0 < distance < 200, total > 0, passengers > 0
* yellow    - as green plus a required fare and passenger count;
              distance < 300; optionally one pickup month
* by fare   - fare, passengers and distance non-null and > 0; one pickup
              month; no distance cap, total and zones unchecked, flag kept
* for-hire  - pickup text parsed with an exact pattern (else null, kept);
              duration > 0 and distance > 0

All filters are column expressions, so they reach the Parquet scan as
pushed filters (the month condition is a half-open range for that reason).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.conditional import flag_to_int
from quarry.functions.dates import hour_start, in_month, normalize_timestamp
from quarry.operators.counting import StageCounts
from quarry.operators.profiling import (
    correlation_matrix,
    crosstab,
    describe,
    group_non_null_counts,
    histogram,
    linear_fit,
    pearson,
    profile_schema,
    scatter_counts,
)
from quarry.session import run_dir, written_once
from quarry.sources.files import scan_csv, write_csv, write_parquet
from quarry.sources.tables import TAXI_TRIPS, read_table

YEAR, MONTH = 2024, 1
MAX_TRIP_SECONDS = 18_000
TRIP_COLUMNS = [f.name for f in TAXI_TRIPS.fields]


def _flag_int(df: DataFrame) -> DataFrame:
    return df.withColumn("store_and_fwd_flag", flag_to_int("store_and_fwd_flag"))


def green_rules() -> Column:
    c = F.col
    return (
        (c("service") == "green")
        & c("pu_location_id").isNotNull()
        & c("do_location_id").isNotNull()
        & (c("trip_distance") > 0)
        & (c("trip_distance") < 200)
        & (c("total_amount") > 0)
        & (c("passenger_count") > 0)
    )


def yellow_rules(year: int | None = YEAR, month: int | None = MONTH) -> Column:
    c = F.col
    cond = (
        (c("service") == "yellow")
        & c("pu_location_id").isNotNull()
        & c("do_location_id").isNotNull()
        & c("fare_amount").isNotNull()
        & (c("trip_distance") > 0)
        & (c("trip_distance") < 300)
        & (c("total_amount") > 0)
        & (c("passenger_count") > 0)
    )
    if year is not None and month is not None:
        cond = cond & in_month("pickup_at", year, month)
    return cond


def fare_rules(year: int = YEAR, month: int = MONTH) -> Column:
    c = F.col
    return (
        (c("service") == "yellow")
        & (c("fare_amount") > 0)
        & (c("passenger_count") > 0)
        & (c("trip_distance") > 0)
        & in_month("pickup_at", year, month)
    )


def clean_green(trips: DataFrame) -> DataFrame:
    """Green trips passing the green rules, flag as 0/1, every other column unchanged."""
    return _flag_int(trips.filter(green_rules())).select(*TRIP_COLUMNS)


def clean_yellow(trips: DataFrame, year: int | None = YEAR, month: int | None = MONTH) -> DataFrame:
    """Yellow trips passing the yellow rules (one month unless ``year``/``month`` are None)."""
    return _flag_int(trips.filter(yellow_rules(year, month))).select(*TRIP_COLUMNS)


def clean_by_fare(trips: DataFrame, year: int = YEAR, month: int = MONTH) -> DataFrame:
    """Yellow trips of one month with positive fare, passengers and distance; flag kept as text."""
    return trips.filter(fare_rules(year, month)).select(*TRIP_COLUMNS)


def clean_for_hire(hire: DataFrame) -> DataFrame:
    """For-hire trips with a parsed pickup time and positive duration and distance."""
    return hire.withColumn(
        "pickup_datetime", normalize_timestamp("pickup_datetime", "yyyy-MM-dd HH:mm:ss")
    ).filter((F.col("trip_duration") > 0) & (F.col("trip_distance") > 0))


def run_cleaning(
    spark: SparkSession,
    trips: DataFrame,
    cleaner,
    out_dir: str,
    parquet_files: int | None = 20,
    write_csv_copy: bool = True,
) -> tuple[DataFrame, dict[str, int]]:
    """Clean ``trips`` with ``cleaner``, write Parquet (and CSV), report row counts.

    The input and output counts are gathered while the Parquet write runs and
    written as the table ``counts`` beside the output; the CSV copy is written from the Parquet output, so the input is
    scanned and cleaned once.  Returns the cleaned rows read back from the
    Parquet output.
    """
    counts = StageCounts()
    cleaned = counts.watch(cleaner(counts.watch(trips, input_rows=F.count(F.lit(1)))), output_rows=F.count(F.lit(1)))
    parquet_path = write_parquet(cleaned, f"{out_dir}/parquet", partitions=parquet_files)
    result = spark.read.schema(cleaned.schema).parquet(parquet_path)
    if write_csv_copy:
        write_csv(result, f"{out_dir}/csv")
    counts.write(spark, f"{out_dir}/counts")
    return result, counts.values()


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")


def clean_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole green cleaning job: Parquet in 20 files and CSV with header, with row counts."""
    result, _ = run_cleaning(spark, _trips(spark, data_dir), clean_green, run_dir(spark, "clean-green"))
    return result


def clean_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole yellow cleaning job for January 2024: Parquet output and row counts."""
    result, _ = run_cleaning(
        spark, _trips(spark, data_dir), clean_yellow, run_dir(spark, "clean-yellow"),
        parquet_files=None, write_csv_copy=False,
    )
    return result


def clean_trips_by_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare-rule cleaning for January 2024: Parquet in 20 files and CSV with header."""
    result, _ = run_cleaning(spark, _trips(spark, data_dir), clean_by_fare, run_dir(spark, "clean-by-fare"))
    return result


def clean_for_hire_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_for_hire(read_table(spark, data_dir, "hire_trips"))


def read_monthly_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read many monthly trip files as one table, merging schemas that differ between months.

    A column missing from some months reads as null for their rows.
    """
    from quarry.sources.files import scan_parquet

    merged = scan_parquet(spark, pattern, merge_schema=True)
    return merged.select(
        *[
            (F.col(f.name) if f.name in merged.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in TAXI_TRIPS.fields
        ]
    )


def cleaned_trips_csv_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV copy of the green cleaning job back with header and declared types."""
    out = run_dir(spark, "clean-green-csv")
    result, _ = run_cleaning(spark, _trips(spark, data_dir), clean_green, out)
    return scan_csv(spark, f"{out}/csv", result.schema)


# ---------------------------------------------------------------------------
# Metrics of the cleaned yellow month


def _yellow_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_yellow(_trips(spark, data_dir))


TRIP_SUMMARY_SQL = """
SELECT count(*) AS trips, sum(total_amount) AS total_revenue, avg(trip_distance) AS avg_distance
FROM taxi_trips
WHERE service = 'yellow' AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
  AND fare_amount IS NOT NULL AND trip_distance > 0 AND trip_distance < 300 AND total_amount > 0
  AND passenger_count > 0 AND pickup_at >= TIMESTAMP '2024-01-01' AND pickup_at < TIMESTAMP '2024-02-01'
"""


def summary(df: DataFrame) -> DataFrame:
    """Trip count, total revenue and mean distance in one aggregate."""
    return df.agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary(_yellow_month(spark, data_dir))


YELLOW_MONTH_SQL = """
SELECT * FROM taxi_trips
WHERE service = 'yellow' AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
  AND fare_amount IS NOT NULL AND trip_distance > 0 AND trip_distance < 300 AND total_amount > 0
  AND passenger_count > 0 AND pickup_at >= TIMESTAMP '2024-01-01' AND pickup_at < TIMESTAMP '2024-02-01'
"""

DAILY_TRIP_METRICS_SQL = f"""
SELECT CAST(pickup_at AS DATE) AS trip_date, count(*) AS trips, sum(total_amount) AS total_revenue
FROM ({YELLOW_MONTH_SQL}) GROUP BY 1
"""


def daily_metrics(df: DataFrame) -> DataFrame:
    """Trips and revenue per pickup date; both metrics in one aggregate."""
    return df.groupBy(F.to_date("pickup_at").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_revenue")
    )


def daily_trip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_metrics(_yellow_month(spark, data_dir))


FARE_RULE_TRIP_METRICS_SQL = """
SELECT CAST(pickup_at AS DATE) AS trip_date, count(*) AS trips, sum(total_amount) AS total_revenue,
       avg(trip_distance) AS avg_distance
FROM taxi_trips
WHERE service = 'yellow' AND fare_amount > 0 AND passenger_count > 0 AND trip_distance > 0
  AND pickup_at >= TIMESTAMP '2024-01-01' AND pickup_at < TIMESTAMP '2024-02-01'
GROUP BY ROLLUP (CAST(pickup_at AS DATE))
"""


def fare_rule_trip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips, revenue and mean distance plus a month row (null date), fare rules."""
    df = clean_by_fare(_trips(spark, data_dir))
    days = df.groupBy(F.to_date("pickup_at").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_revenue"), F.sum("trip_distance").alias("distance")
    )
    # An aggregate without keys has its row even if the month is empty.
    month = days.agg(
        F.lit(None).cast("date").alias("trip_date"), F.coalesce(F.sum("trips"), F.lit(0)).alias("trips"),
        F.sum("total_revenue").alias("total_revenue"), F.sum("distance").alias("distance"),
    )
    mean = F.try_divide("distance", "trips").alias("avg_distance")
    return days.unionByName(month).select("trip_date", "trips", "total_revenue", mean)


TRIP_DURATION_METRICS_SQL = f"""
SELECT trip_id, pickup_at, passenger_count, trip_distance, duration_sec, duration_sec / 60.0 AS duration_min,
       CAST(hour(pickup_at) AS INTEGER) AS pickup_hour
FROM (SELECT *, CAST(trunc((epoch_us(dropoff_at) - epoch_us(pickup_at)) / 1000000) AS BIGINT) AS duration_sec
      FROM ({YELLOW_MONTH_SQL}))
WHERE duration_sec < 18000
"""


def duration_sec(start: str = "pickup_at", end: str = "dropoff_at") -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff("SECOND", F.col(start), F.col(end)).cast("bigint")


def with_duration(df: DataFrame, max_seconds: int = MAX_TRIP_SECONDS) -> DataFrame:
    """Duration in seconds and minutes and the pickup hour; trips of ``max_seconds`` or more dropped."""
    return (
        df.withColumn("duration_sec", duration_sec())
        .filter(F.col("duration_sec") < max_seconds)
        .withColumn("duration_min", F.col("duration_sec") / F.lit(60.0))
        .withColumn("pickup_hour", F.hour("pickup_at").cast("int"))
    )


def trip_duration_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_duration(_yellow_month(spark, data_dir)).select(
        "trip_id", "pickup_at", "passenger_count", "trip_distance", "duration_sec", "duration_min", "pickup_hour"
    )


TRIP_AVERAGES_SQL = f"""
SELECT 'all' AS segment, count(*) AS trips, avg(duration_min) AS avg_duration_min,
       avg(trip_distance) AS avg_distance FROM ({TRIP_DURATION_METRICS_SQL})
UNION ALL
SELECT 'multi_passenger', count(*), avg(duration_min), avg(trip_distance)
FROM ({TRIP_DURATION_METRICS_SQL}) WHERE passenger_count >= 2
"""


def trip_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration and distance overall and for trips with several passengers, in one pass."""
    df = with_duration(_yellow_month(spark, data_dir))
    multi = F.col("passenger_count") >= 2
    one = df.agg(
        F.count(F.lit(1)).alias("_n_all"),
        F.avg("duration_min").alias("_d_all"),
        F.avg("trip_distance").alias("_x_all"),
        F.count(F.when(multi, F.lit(1))).alias("_n_multi"),
        F.avg(F.when(multi, F.col("duration_min"))).alias("_d_multi"),
        F.avg(F.when(multi, F.col("trip_distance"))).alias("_x_multi"),
    )
    rows = [
        F.struct(F.lit(seg).alias("segment"), F.col(f"_n_{k}").alias("trips"),
                 F.col(f"_d_{k}").alias("avg_duration_min"), F.col(f"_x_{k}").alias("avg_distance"))
        for seg, k in (("all", "all"), ("multi_passenger", "multi"))
    ]
    return one.select(F.inline(F.array(*rows)))


PEAK_HOURS_SQL = f"""
WITH h AS (SELECT CAST(range AS INTEGER) AS pickup_hour FROM range(24)),
c AS (SELECT pickup_hour, count(*) AS trips FROM ({TRIP_DURATION_METRICS_SQL}) GROUP BY 1),
j AS (SELECT h.pickup_hour, coalesce(c.trips, 0) AS trips FROM h LEFT JOIN c USING (pickup_hour))
SELECT pickup_hour, trips, CAST(dense_rank() OVER (ORDER BY trips DESC) AS INTEGER) AS rank,
       dense_rank() OVER (ORDER BY trips DESC) <= 3 AS is_peak
FROM j
"""


def peak_hours(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Trip starts per hour of day (all 24 hours) with the ``k`` busiest ranks marked."""
    df = with_duration(_yellow_month(spark, data_dir))
    counts = df.groupBy("pickup_hour").agg(F.count(F.lit(1)).alias("trips"))
    hours = df.sparkSession.range(24).select(F.col("id").cast("int").alias("pickup_hour"))
    full = hours.join(F.broadcast(counts), "pickup_hour", "left").select(
        "pickup_hour", F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips")
    )
    w = Window.orderBy(F.col("trips").desc())  # 24 rows
    ranked = full.withColumn("rank", F.dense_rank().over(w).cast("int"))
    return ranked.withColumn("is_peak", F.col("rank") <= k)


# ---------------------------------------------------------------------------
# Weather


def yellow_trips_any_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips passing the yellow rules without the month condition, with durations."""
    return with_duration(clean_yellow(_trips(spark, data_dir), None, None))


def hourly_demand(trips: DataFrame) -> DataFrame:
    """Trips and summed duration per pickup hour: a pre-aggregate, so joins see one row per hour."""
    return trips.groupBy(hour_start("pickup_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("_trips"), F.sum("duration_min").alias("_dur")
    )


DEMAND_BY_WEATHER_SQL = """
WITH t AS (
  SELECT date_trunc('hour', pickup_at) AS hour,
         CAST(trunc((epoch_us(dropoff_at) - epoch_us(pickup_at)) / 1000000) AS BIGINT) AS duration_sec
  FROM taxi_trips
  WHERE service = 'yellow' AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
    AND fare_amount IS NOT NULL AND trip_distance > 0 AND trip_distance < 300 AND total_amount > 0
    AND passenger_count > 0),
tt AS (SELECT hour, count(*) AS n, sum(duration_sec / 60.0) AS d FROM t WHERE duration_sec < 18000 GROUP BY hour),
w AS (SELECT DISTINCT obs_time, condition FROM weather_hourly)
SELECT condition, count(*) AS hours, CAST(coalesce(sum(n), 0) AS BIGINT) AS trips,
       coalesce(sum(n), 0) / count(*) AS trips_per_hour, sum(d) / sum(n) AS avg_duration_min
FROM w LEFT JOIN tt ON w.obs_time = tt.hour GROUP BY condition
"""


def demand_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand and mean trip length per weather condition over reported hours."""
    demand = hourly_demand(yellow_trips_any_month(spark, data_dir))
    weather = read_table(spark, data_dir, "weather_hourly").select("obs_time", "condition").distinct()
    joined = weather.join(demand, weather["obs_time"] == demand["hour"], "left")
    return joined.groupBy("condition").agg(
        F.count(F.lit(1)).alias("hours"),
        F.coalesce(F.sum("_trips"), F.lit(0)).cast("bigint").alias("trips"),
        (F.coalesce(F.sum("_trips"), F.lit(0)) / F.count(F.lit(1))).alias("trips_per_hour"),
        F.try_divide(F.sum("_dur"), F.sum("_trips")).alias("avg_duration_min"),
    )


WEATHER_CORRELATION_SQL = """
WITH t AS (
  SELECT date_trunc('hour', pickup_at) AS hour
  FROM taxi_trips
  WHERE service = 'yellow' AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
    AND fare_amount IS NOT NULL AND trip_distance > 0 AND trip_distance < 300 AND total_amount > 0
    AND passenger_count > 0
    AND CAST(trunc((epoch_us(dropoff_at) - epoch_us(pickup_at)) / 1000000) AS BIGINT) < 18000),
d AS (SELECT hour, count(*) AS n FROM t GROUP BY hour),
h AS (SELECT obs_time, avg(temperature_c) AS temperature_c, avg(precip_mm) AS precip_mm
      FROM weather_hourly GROUP BY obs_time),
x AS (SELECT h.*, CAST(coalesce(d.n, 0) AS DOUBLE) AS demand FROM h LEFT JOIN d ON h.obs_time = d.hour),
s AS (
  SELECT 'temperature_c' AS factor, regr_count(demand, temperature_c) AS n,
         CASE WHEN regr_sxx(demand, temperature_c) * regr_syy(demand, temperature_c) > 0
              THEN regr_sxy(demand, temperature_c) / sqrt(regr_sxx(demand, temperature_c) * regr_syy(demand, temperature_c)) END AS r
  FROM x
  UNION ALL
  SELECT 'precip_mm', regr_count(demand, precip_mm),
         CASE WHEN regr_sxx(demand, precip_mm) * regr_syy(demand, precip_mm) > 0
              THEN regr_sxy(demand, precip_mm) / sqrt(regr_sxx(demand, precip_mm) * regr_syy(demand, precip_mm)) END
  FROM x)
SELECT factor, n, r, CASE WHEN abs(r) < 1 THEN r * sqrt((n - 2) / (1 - r * r)) END AS t_stat FROM s
"""


def weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r and t statistic of hourly demand against temperature and precipitation."""
    demand = hourly_demand(yellow_trips_any_month(spark, data_dir))
    weather = read_table(spark, data_dir, "weather_hourly").groupBy("obs_time").agg(
        F.avg("temperature_c").alias("temperature_c"), F.avg("precip_mm").alias("precip_mm")
    )
    hourly = weather.join(demand, weather["obs_time"] == demand["hour"], "left").select(
        "temperature_c", "precip_mm", F.coalesce(F.col("_trips"), F.lit(0)).cast("double").alias("demand")
    )
    factors = ["temperature_c", "precip_mm"]
    one = hourly.agg(
        *[F.regr_count("demand", f).alias(f"n_{f}") for f in factors],
        *[pearson(f, "demand").alias(f"r_{f}") for f in factors],
    )
    rows = F.array(*[
        F.struct(F.lit(f).alias("factor"), F.col(f"n_{f}").alias("n"), F.col(f"r_{f}").alias("r"))
        for f in factors
    ])
    out = one.select(F.inline(rows))
    t = F.col("r") * F.sqrt((F.col("n") - 2) / (1 - F.col("r") * F.col("r")))
    return out.withColumn("t_stat", F.when(F.abs(F.col("r")) < 1, t))


# ---------------------------------------------------------------------------
# Imputation, zones and approximate answers

IMPUTE_MISSING_TRIP_VALUES_SQL = """
WITH m AS (SELECT service, avg(fare_amount) AS mf, avg(total_amount) AS mt FROM taxi_trips GROUP BY service),
pc AS (SELECT service, passenger_count, count(*) AS c FROM taxi_trips
       WHERE passenger_count IS NOT NULL GROUP BY 1, 2),
mode AS (SELECT service, first(passenger_count ORDER BY c DESC, passenger_count) AS mp FROM pc GROUP BY service)
SELECT t.trip_id, t.service, coalesce(t.passenger_count, mode.mp) AS passenger_count,
       coalesce(t.fare_amount, m.mf) AS fare_amount, coalesce(t.total_amount, m.mt) AS total_amount,
       list_filter(['fare_amount', 'total_amount', 'passenger_count'],
                   lambda x, i: [t.fare_amount IS NULL AND m.mf IS NOT NULL,
                              t.total_amount IS NULL AND m.mt IS NOT NULL,
                              t.passenger_count IS NULL AND mode.mp IS NOT NULL][i]) AS filled_columns
FROM taxi_trips t LEFT JOIN m USING (service) LEFT JOIN mode USING (service)
"""


def impute_missing(df: DataFrame, group: str = "service") -> DataFrame:
    """Fill null fares and totals with the group mean, null passenger counts with the group mode.

    The per-group statistics are one small aggregate (passenger counts are
    pre-counted per value, so the mode never gathers rows), broadcast back.
    """
    means = df.groupBy(group).agg(F.avg("fare_amount").alias("_mf"), F.avg("total_amount").alias("_mt"))
    freq = df.filter(F.col("passenger_count").isNotNull()).groupBy(group, "passenger_count").agg(
        F.count(F.lit(1)).alias("_c")
    )
    mode = freq.groupBy(group).agg(
        F.min(F.struct((-F.col("_c")).alias("_negc"), F.col("passenger_count").alias("_v")))["_v"].alias("_mp")
    )
    stats = written_once(means.join(mode, group, "full"), "group-statistics")
    j = df.join(stats, group, "left")
    fill_fare = F.col("fare_amount").isNull() & F.col("_mf").isNotNull()
    fill_total = F.col("total_amount").isNull() & F.col("_mt").isNotNull()
    fill_pc = F.col("passenger_count").isNull() & F.col("_mp").isNotNull()
    filled = F.array_compact(F.array(
        F.when(fill_fare, F.lit("fare_amount")),
        F.when(fill_total, F.lit("total_amount")),
        F.when(fill_pc, F.lit("passenger_count")),
    ))
    return j.select(
        "trip_id",
        group,
        F.coalesce("passenger_count", "_mp").alias("passenger_count"),
        F.coalesce("fare_amount", "_mf").alias("fare_amount"),
        F.coalesce("total_amount", "_mt").alias("total_amount"),
        filled.alias("filled_columns"),
    )


def impute_missing_trip_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute_missing(_trips(spark, data_dir))


TRIPS_BY_PICKUP_BOROUGH_SQL = f"""
SELECT z.borough, count(*) AS trips, sum(t.total_amount) AS total_revenue, avg(t.trip_distance) AS avg_distance
FROM ({YELLOW_MONTH_SQL}) t LEFT JOIN taxi_zones z ON t.pu_location_id = z.location_id
GROUP BY z.borough
"""


def trips_by_pickup_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned month enriched with the pickup borough; trips, revenue and distance per borough.

    Trips are pre-aggregated per pickup zone before the zone lookup, so the
    join sees one row per zone however skewed the pickups are.
    """
    per_zone = _yellow_month(spark, data_dir).groupBy("pu_location_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_rev"),
        F.sum("trip_distance").alias("_dist"),
    )
    zones = read_table(spark, data_dir, "taxi_zones").select("location_id", "borough")
    j = per_zone.join(zones, per_zone["pu_location_id"] == zones["location_id"], "left")
    return j.groupBy("borough").agg(
        F.sum("_n").cast("bigint").alias("trips"),
        F.sum("_rev").alias("total_revenue"),
        (F.sum("_dist") / F.sum("_n")).alias("avg_distance"),
    )


ZONE_LOOKUP_MISSES_SQL = """
WITH ids AS (
  SELECT 'taxi' AS source, 'pickup' AS side, pu_location_id AS location_id FROM taxi_trips
  UNION ALL SELECT 'taxi', 'dropoff', do_location_id FROM taxi_trips
  UNION ALL SELECT 'hire', 'pickup', pu_location_id FROM hire_trips
  UNION ALL SELECT 'hire', 'dropoff', do_location_id FROM hire_trips)
SELECT source, side, location_id, count(*) AS trips FROM ids
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM taxi_zones)
GROUP BY 1, 2, 3
"""


def zone_lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per (source, side, zone id) whose non-null zone id is not in the zone table."""
    taxi = _trips(spark, data_dir)
    hire = read_table(spark, data_dir, "hire_trips")

    def side(df: DataFrame, source: str, name: str, col: str) -> DataFrame:
        return df.select(F.lit(source).alias("source"), F.lit(name).alias("side"), F.col(col).alias("location_id"))

    ids = (
        side(taxi, "taxi", "pickup", "pu_location_id")
        .unionByName(side(taxi, "taxi", "dropoff", "do_location_id"))
        .unionByName(side(hire, "hire", "pickup", "pu_location_id"))
        .unionByName(side(hire, "hire", "dropoff", "do_location_id"))
        .filter(F.col("location_id").isNotNull())
    )
    counts = ids.groupBy("source", "side", "location_id").agg(F.count(F.lit(1)).alias("trips"))
    zones = read_table(spark, data_dir, "taxi_zones").select(F.col("location_id").alias("_z"))
    return counts.join(zones, F.col("location_id") == F.col("_z"), "left_anti")


def trip_distance_quantiles_approx(spark: SparkSession, data_dir: str,
                                   probs: tuple[float, ...] = (0.5, 0.9, 0.99),
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate distance percentiles per service (rank error about n / ``accuracy``)."""
    trips = _trips(spark, data_dir)
    rows = clean_green(trips).unionByName(clean_yellow(trips, None, None))
    q = rows.groupBy("service").agg(
        F.percentile_approx("trip_distance", list(probs), accuracy).alias("_q")
    )
    return q.select(
        "service",
        F.inline(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_q").alias("value"))),
    )


def daily_zone_pairs_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per pickup date: exact trip count and an approximate count of distinct zone pairs."""
    trips = _trips(spark, data_dir).filter(
        F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull()
    )
    return trips.groupBy(F.to_date("pickup_at").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(F.struct("pu_location_id", "do_location_id"), rsd).alias("pairs_estimate"),
    )


# ---------------------------------------------------------------------------
# Profiling of the trip tables

MEASURES = ["passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount"]


def trips_profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_schema(_trips(spark, data_dir))


def trips_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe(_trips(spark, data_dir), MEASURES)


TRIPS_DESCRIBE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean,
       CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, min({c})::DOUBLE AS min,
       quantile_cont({c}, 0.25)::DOUBLE AS q25, quantile_cont({c}, 0.5)::DOUBLE AS q50,
       quantile_cont({c}, 0.75)::DOUBLE AS q75, max({c})::DOUBLE AS max FROM taxi_trips"""
    for c in MEASURES
)


def trips_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram(_yellow_month(spark, data_dir), ["trip_distance", "fare_amount", "total_amount"])


def trips_scatter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return scatter_counts(_yellow_month(spark, data_dir), "trip_distance", "fare_amount")


TRIPS_SCATTER_COUNTS_SQL = f"""
SELECT trip_distance, fare_amount, count(*) AS points FROM ({YELLOW_MONTH_SQL})
WHERE trip_distance IS NOT NULL AND fare_amount IS NOT NULL GROUP BY 1, 2
"""


def trips_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation_matrix(_yellow_month(spark, data_dir), MEASURES)


def fare_distance_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    fit = linear_fit(_yellow_month(spark, data_dir), "trip_distance", "fare_amount")
    return fit.select("trip_id", "trip_distance", "fare_amount", "fitted", "slope", "intercept", "r", "n")


def trips_non_null_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_non_null_counts(_trips(spark, data_dir), ["service"])


TRIPS_NON_NULL_BY_SERVICE_SQL = "SELECT service, " + ", ".join(
    f"count({c}) AS {c}" for c in TRIP_COLUMNS if c != "service"
) + " FROM taxi_trips WHERE service IS NOT NULL GROUP BY service"


def trips_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return crosstab(_trips(spark, data_dir), "passenger_count", "payment_type", "trips")


TRIPS_CROSSTAB_SQL = """
WITH r AS (SELECT * FROM taxi_trips WHERE passenger_count IS NOT NULL AND payment_type IS NOT NULL),
p AS (SELECT DISTINCT passenger_count FROM r), t AS (SELECT DISTINCT payment_type FROM r),
c AS (SELECT passenger_count, payment_type, count(*) AS n FROM r GROUP BY 1, 2)
SELECT p.passenger_count, t.payment_type, coalesce(c.n, 0) AS trips
FROM p CROSS JOIN t LEFT JOIN c ON c.passenger_count = p.passenger_count AND c.payment_type = t.payment_type
"""


SERVICE_MEAN_BY_VENDOR_SQL = """
SELECT service, vendor_id, count(*) AS trips, min(fare_amount) AS min_fare, sum(total_amount) AS sum_total,
       avg(trip_distance) AS avg_distance,
       CAST(row_number() OVER (ORDER BY avg(trip_distance) DESC NULLS LAST, service, vendor_id NULLS LAST)
            AS INTEGER) AS position
FROM taxi_trips GROUP BY service, vendor_id
"""


def service_mean_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, count, sum and mean per (service, vendor), ranked by mean distance."""
    g = _trips(spark, data_dir).groupBy("service", "vendor_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.min("fare_amount").alias("min_fare"),
        F.sum("total_amount").alias("sum_total"),
        F.avg("trip_distance").alias("avg_distance"),
    )
    w = Window.orderBy(  # one row per group: services x vendors
        F.col("avg_distance").desc_nulls_last(), F.col("service").asc(), F.col("vendor_id").asc_nulls_last()
    )
    return g.withColumn("position", F.row_number().over(w).cast("int"))


# ---------------------------------------------------------------------------
# SQL statements of the cleaning presets and profiles (used by the tests)

_FLAG_SQL = "CAST(CASE WHEN store_and_fwd_flag = 'Y' THEN 1 ELSE 0 END AS INTEGER) AS store_and_fwd_flag"
_CLEAN_COLUMNS_SQL = ", ".join(_FLAG_SQL if c == "store_and_fwd_flag" else c for c in TRIP_COLUMNS)
_GREEN_WHERE_SQL = """service = 'green' AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
  AND trip_distance > 0 AND trip_distance < 200 AND total_amount > 0 AND passenger_count > 0"""
_YELLOW_WHERE_SQL = """service = 'yellow' AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
  AND fare_amount IS NOT NULL AND trip_distance > 0 AND trip_distance < 300 AND total_amount > 0
  AND passenger_count > 0"""

CLEAN_GREEN_TRIPS_SQL = f"SELECT {_CLEAN_COLUMNS_SQL} FROM taxi_trips WHERE {_GREEN_WHERE_SQL}"

CLEAN_YELLOW_TRIPS_SQL = f"""SELECT {_CLEAN_COLUMNS_SQL} FROM taxi_trips WHERE {_YELLOW_WHERE_SQL}
  AND pickup_at >= TIMESTAMP '2024-01-01' AND pickup_at < TIMESTAMP '2024-02-01'"""

CLEAN_TRIPS_BY_FARE_SQL = """SELECT * FROM taxi_trips
WHERE service = 'yellow' AND fare_amount > 0 AND passenger_count > 0 AND trip_distance > 0
  AND pickup_at >= TIMESTAMP '2024-01-01' AND pickup_at < TIMESTAMP '2024-02-01'"""

CLEAN_FOR_HIRE_TRIPS_SQL = r"""SELECT license_num, dispatch_base,
  CASE WHEN regexp_full_match(pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       THEN try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') END AS pickup_datetime,
  dropoff_datetime, pu_location_id, do_location_id, trip_distance, trip_duration, base_fare
FROM hire_trips WHERE trip_duration > 0 AND trip_distance > 0"""

CLEANED_BOTH_SERVICES_SQL = f"""SELECT service, trip_distance FROM taxi_trips WHERE {_GREEN_WHERE_SQL}
UNION ALL SELECT service, trip_distance FROM taxi_trips WHERE {_YELLOW_WHERE_SQL}"""

DAILY_ZONE_PAIRS_EXACT_SQL = """SELECT CAST(pickup_at AS DATE) AS trip_date, count(*) AS trips,
  count(DISTINCT (pu_location_id, do_location_id)) AS pairs
FROM taxi_trips WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL GROUP BY 1"""

_HIST_COLS = ["trip_distance", "fare_amount", "total_amount"]
TRIPS_HISTOGRAM_SQL = f"""
WITH y AS ({CLEAN_YELLOW_TRIPS_SQL}),
l AS ({" UNION ALL ".join(f"SELECT '{c}' AS c, CAST({c} AS DOUBLE) AS v FROM y" for c in _HIST_COLS)}),
b AS (SELECT c, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
      FROM l WHERE v IS NOT NULL GROUP BY c),
cols AS (SELECT * FROM (VALUES {", ".join(f"('{c}')" for c in _HIST_COLS)}) t(c)),
bb AS (SELECT cols.c, lo, (hi - lo) / 10 AS w FROM cols LEFT JOIN b USING (c)),
cnt AS (SELECT l.c, least(greatest(CAST(floor((v - lo) / w) AS INTEGER), 0), 9) AS bin, count(*) AS n
        FROM l JOIN bb USING (c) WHERE v IS NOT NULL GROUP BY 1, 2)
SELECT bb.c AS column_name, CAST(g.bin AS INTEGER) AS bin, lo + g.bin * w AS bin_lo, lo + (g.bin + 1) * w AS bin_hi,
       coalesce(cnt.n, 0) AS count
FROM bb CROSS JOIN range(10) g(bin) LEFT JOIN cnt ON cnt.c = bb.c AND cnt.bin = g.bin
"""


def _r_sql(a: str, b: str) -> str:
    sxx, syy, sxy = (f"regr_{k}(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE))" for k in ("sxx", "syy", "sxy"))
    return f"CASE WHEN {sxx} * {syy} > 0 THEN greatest(-1.0, least(1.0, {sxy} / sqrt({sxx} * {syy}))) END"


def _corr_cell_sql(a: str, b: str) -> str:
    if a == b:
        return f"CASE WHEN count({a}) >= 2 AND var_samp(CAST({a} AS DOUBLE)) > 0 THEN 1.0 END"
    return _r_sql(a, b)


TRIPS_CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_corr_cell_sql(*sorted((a, b), key=MEASURES.index))} AS r "
    f"FROM ({CLEAN_YELLOW_TRIPS_SQL})"
    for a in MEASURES
    for b in MEASURES
)

FARE_DISTANCE_FIT_SQL = f"""
WITH r AS (SELECT * FROM ({CLEAN_YELLOW_TRIPS_SQL}) WHERE trip_distance IS NOT NULL AND fare_amount IS NOT NULL),
f AS (SELECT CASE WHEN regr_sxx(fare_amount, trip_distance) > 0
                  THEN regr_sxy(fare_amount, trip_distance) / regr_sxx(fare_amount, trip_distance) END AS slope,
             regr_avgx(fare_amount, trip_distance) AS ax, regr_avgy(fare_amount, trip_distance) AS ay,
             {_r_sql("trip_distance", "fare_amount")} AS r,
             CAST(regr_count(fare_amount, trip_distance) AS BIGINT) AS n
      FROM r)
SELECT trip_id, trip_distance, fare_amount, (ay - slope * ax) + slope * trip_distance AS fitted,
       slope, ay - slope * ax AS intercept, r, n
FROM r, f
"""

_SIMPLE_TYPES = {f.name: f.dataType.simpleString() for f in TAXI_TRIPS.fields}
TRIPS_PROFILE_SCHEMA_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i} AS position, '{_SIMPLE_TYPES[c]}' AS data_type, count(*) AS rows, "
    f"count({c}) AS non_null FROM taxi_trips"
    for i, c in enumerate(TRIP_COLUMNS)
)


# ---------------------------------------------------------------------------
# Flows between boroughs and for-hire activity per base

TRIP_ZONE_FLOWS_SQL = f"""
WITH t AS (
  SELECT CAST(pickup_at AS DATE) AS trip_date, pu_location_id, do_location_id, total_amount,
         CAST(trunc((epoch_us(dropoff_at) - epoch_us(pickup_at)) / 1000000) AS BIGINT) / 60.0 AS duration_min
  FROM taxi_trips WHERE ({_GREEN_WHERE_SQL}) OR ({_YELLOW_WHERE_SQL}))
SELECT t.trip_date, pz.borough AS pickup_borough, dz.borough AS dropoff_borough, count(*) AS trips,
       sum(t.total_amount) AS total_revenue, avg(t.duration_min) AS avg_duration_min
FROM t LEFT JOIN taxi_zones pz ON t.pu_location_id = pz.location_id
       LEFT JOIN taxi_zones dz ON t.do_location_id = dz.location_id
GROUP BY 1, 2, 3
"""


def trip_zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean duration per day between pickup and drop-off boroughs.

    Input: trips passing their own service's cleaning rules (green, or yellow
    without a month condition), repeats counted.  Trips are first summed per
    (day, pickup zone, drop-off zone) - a partial aggregate, so a hot airport
    zone is combined map-side - and only those sums meet the zone table,
    which is broadcast after a size check.  Unknown zone ids give a null
    borough.
    """
    trips = _trips(spark, data_dir)
    cleaned = trips.filter(green_rules() | yellow_rules(None, None))
    per_pair = cleaned.groupBy(
        F.to_date("pickup_at").alias("trip_date"), "pu_location_id", "do_location_id"
    ).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("total_amount").alias("_rev"),
        F.sum(duration_sec() / F.lit(60.0)).alias("_dur"),
    )
    zones = read_table(spark, data_dir, "taxi_zones").select("location_id", "borough")
    pz = zones.select(F.col("location_id").alias("_pz"), F.col("borough").alias("pickup_borough"))
    dz = zones.select(F.col("location_id").alias("_dz"), F.col("borough").alias("dropoff_borough"))
    joined = per_pair.join(pz, F.col("pu_location_id") == F.col("_pz"), "left").join(
        dz, F.col("do_location_id") == F.col("_dz"), "left"
    )
    return joined.groupBy("trip_date", "pickup_borough", "dropoff_borough").agg(
        F.sum("_n").cast("bigint").alias("trips"),
        F.sum("_rev").alias("total_revenue"),
        (F.sum("_dur") / F.sum("_n")).alias("avg_duration_min"),
    )


HIRE_BASE_DAILY_SQL = r"""
WITH h AS (
  SELECT dispatch_base,
         CAST(CASE WHEN regexp_full_match(pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   THEN try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') END AS DATE) AS trip_date,
         trip_distance, base_fare, trip_duration
  FROM hire_trips WHERE trip_duration > 0 AND trip_distance > 0)
SELECT dispatch_base, trip_date, count(*) AS trips, sum(trip_distance) AS total_distance,
       sum(base_fare) AS total_base_fare, avg(trip_duration) / 60.0 AS avg_duration_min
FROM h GROUP BY 1, 2
"""


def hire_base_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire trips, distance, fares and mean duration per dispatch base and pickup day.

    Input: the cleaned for-hire trips; a pickup text that does not parse
    gives a null day, which forms its own group.  The heavily skewed bases
    are combined map-side by the partial aggregate.
    """
    hire = clean_for_hire(read_table(spark, data_dir, "hire_trips"))
    return hire.groupBy("dispatch_base", F.to_date("pickup_datetime").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_distance").alias("total_distance"),
        F.sum("base_fare").alias("total_base_fare"),
        (F.avg("trip_duration") / F.lit(60.0)).alias("avg_duration_min"),
    )
