"""Weather station jobs: TMAX cleaning, precipitation reports and city climate.

Observation rows are daily values per station and element, with ``date`` as
``YYYYMMDD`` text and values in tenths (of a degree or of a millimetre).
A NULL ``qflag`` means the value passed quality checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelab.operators.spatial import nearest_site
from lakelab.sources import schemas
from lakelab.sources.files import read_csv, write_csv, write_json
from lakelab.sources.tables import read_table

COUNTRY_PREFIX = "CA"
PRECIP_YEAR = "2012"
MONTHS = [f"{PRECIP_YEAR}-{m:02d}" for m in range(1, 13)]
MAX_CITY_AREA_KM2 = 10_000.0


def _obs(spark, base_dir):
    return read_table(spark, base_dir, "weather_obs")


# ---------------------------------------------------------------- TMAX cleaning

def observation_etl(obs: DataFrame, country_prefix: str = COUNTRY_PREFIX) -> DataFrame:
    """Unflagged TMAX rows of stations whose id starts with ``country_prefix``, in degrees C."""
    kept = obs.where(F.col("qflag").isNull() & F.col("station").startswith(country_prefix)
                     & (F.col("observation") == F.lit("TMAX")))
    return kept.select("station", "date", (F.col("value") / F.lit(10.0)).alias("tmax"))


OBSERVATION_ETL_SQL = """
SELECT station, date, (value / 10.0)::DOUBLE AS tmax FROM weather_obs
WHERE qflag IS NULL AND starts_with(station, 'CA') AND observation = 'TMAX'
"""


def observation_etl_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return observation_etl(_obs(spark, base_dir))


def observation_etl_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Read headerless observation CSV files with the declared schema; write gzip JSON lines."""
    result = observation_etl(read_csv(spark, input_dir, schemas.WEATHER_OBS, header=False))
    write_json(result, output_dir, compression="gzip")
    return result


# ---------------------------------------------------------------- precipitation

def precipitation_rows(obs: DataFrame, year: str | None = PRECIP_YEAR) -> DataFrame:
    """Unflagged PRCP rows (of one year, when given), repeats kept."""
    cond = (F.col("observation") == F.lit("PRCP")) & F.col("qflag").isNull()
    if year is not None:
        cond = cond & F.col("date").startswith(year)
    return obs.where(cond).select("station", "date", "value")


def _month(date_col):
    return F.concat(F.substring(date_col, 1, 4), F.lit("-"), F.substring(date_col, 5, 2))


def monthly_precip_totals(obs: DataFrame) -> DataFrame:
    """Total (NULL values skipped, 0 when all are NULL) and row count per station and month of 2012."""
    p = precipitation_rows(obs)
    return p.groupBy("station", _month(F.col("date")).alias("month")).agg(
        F.coalesce(F.sum("value"), F.lit(0)).cast("long").alias("total_precipitation"),
        F.count(F.lit(1)).alias("observations"))


MONTHLY_PRECIP_TOTALS_SQL = """
SELECT station, substr(date, 1, 4) || '-' || substr(date, 5, 2) AS month,
       COALESCE(SUM(value), 0)::BIGINT AS total_precipitation, COUNT(*)::BIGINT AS observations
FROM weather_obs WHERE observation = 'PRCP' AND qflag IS NULL AND starts_with(date, '2012')
GROUP BY 1, 2
"""


def monthly_precip_totals_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_precip_totals(_obs(spark, base_dir))


def station_month_matrix(monthly: DataFrame, value: str) -> DataFrame:
    """Station x month matrix of one measure; the twelve month columns are known up front, so
    the pivot needs no extra pass to discover them. Missing cells stay NULL."""
    return monthly.groupBy("station").pivot("month", MONTHS).agg(F.first(value)).orderBy("station")


def precip_station_month_matrix_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2012 precipitation totals as a station x month matrix (missing cells NULL)."""
    return station_month_matrix(monthly_precip_totals(_obs(spark, base_dir)), "total_precipitation")


PRECIP_STATION_MONTH_MATRIX_SQL = (
    "WITH m AS (" + MONTHLY_PRECIP_TOTALS_SQL + ")\nSELECT station, "
    + ", ".join(f"MAX(total_precipitation) FILTER (WHERE month = '{m}')::BIGINT AS \"{m}\"" for m in MONTHS)
    + "\nFROM m GROUP BY station")


def monthly_precip_totals_job(spark: SparkSession, input_path: str, totals_out: str, counts_out: str) -> DataFrame:
    """Read observation CSV; write the totals and the counts as station x month CSV matrices."""
    monthly = monthly_precip_totals(read_csv(spark, input_path, schemas.WEATHER_OBS, header=False))
    write_csv(station_month_matrix(monthly, "total_precipitation"), totals_out, header=True)
    write_csv(station_month_matrix(monthly, "observations"), counts_out, header=True)
    return monthly


def lowest_precip_station(obs: DataFrame) -> DataFrame:
    """The station with the smallest 2012 total; ties go to the smallest station id."""
    totals = precipitation_rows(obs).groupBy("station").agg(
        F.coalesce(F.sum("value"), F.lit(0)).cast("long").alias("total_precipitation"))
    return totals.orderBy("total_precipitation", "station").limit(1)


LOWEST_PRECIP_STATION_SQL = """
SELECT station, COALESCE(SUM(value), 0)::BIGINT AS total_precipitation
FROM weather_obs WHERE observation = 'PRCP' AND qflag IS NULL AND starts_with(date, '2012')
GROUP BY station ORDER BY total_precipitation, station LIMIT 1
"""


def lowest_precip_station_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return lowest_precip_station(_obs(spark, base_dir))


def precip_marginal_averages(obs: DataFrame) -> DataFrame:
    """Ratio of sums (sum of values / rows) per station and per month of 2012, in one long table."""
    p = precipitation_rows(obs).withColumn("month", _month(F.col("date")))

    def ratio(kind, key):
        return p.groupBy(F.col(key).alias("group_key")).agg(
            (F.coalesce(F.sum("value"), F.lit(0)).cast("double") / F.count(F.lit(1))).alias("average_precipitation")) \
            .select(F.lit(kind).alias("kind"), "group_key", "average_precipitation")

    return ratio("station", "station").unionByName(ratio("month", "month"))


PRECIP_MARGINAL_AVERAGES_SQL = """
WITH p AS (SELECT station, substr(date, 1, 4) || '-' || substr(date, 5, 2) AS month, value
           FROM weather_obs WHERE observation = 'PRCP' AND qflag IS NULL AND starts_with(date, '2012'))
SELECT 'station' AS kind, station AS group_key, (COALESCE(SUM(value), 0) / COUNT(*))::DOUBLE AS average_precipitation
FROM p GROUP BY station
UNION ALL
SELECT 'month', month, (COALESCE(SUM(value), 0) / COUNT(*))::DOUBLE FROM p GROUP BY month
"""


def precip_marginal_averages_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return precip_marginal_averages(_obs(spark, base_dir))


def quarterly_precip_totals(obs: DataFrame) -> DataFrame:
    """Total per station, calendar year and quarter, over all dates."""
    p = precipitation_rows(obs, year=None)
    year = F.substring("date", 1, 4).try_cast("int")
    quarter = (F.floor((F.substring("date", 5, 2).try_cast("int") - 1) / 3) + 1).cast("int")
    return p.groupBy("station", year.alias("year"), quarter.alias("quarter")).agg(
        F.coalesce(F.sum("value"), F.lit(0)).cast("long").alias("total_precipitation"))


QUARTERLY_PRECIP_TOTALS_SQL = """
SELECT station, TRY_CAST(substr(date, 1, 4) AS INTEGER) AS year,
       CAST(floor((TRY_CAST(substr(date, 5, 2) AS INTEGER) - 1) / 3) + 1 AS INTEGER) AS quarter,
       COALESCE(SUM(value), 0)::BIGINT AS total_precipitation
FROM weather_obs WHERE observation = 'PRCP' AND qflag IS NULL
GROUP BY 1, 2, 3
"""


def quarterly_precip_totals_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return quarterly_precip_totals(_obs(spark, base_dir))


# ---------------------------------------------------------------- stations and cities

def station_avg_tmax(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Rows and mean daily maximum (degrees C) per listed station, with its coordinates."""
    tmax = obs.where((F.col("observation") == F.lit("TMAX")) & F.col("qflag").isNull()
                     & F.col("value").isNotNull())
    per = tmax.groupBy("station").agg(F.count(F.lit(1)).alias("n"),
                                      F.avg(F.col("value") / F.lit(10.0)).alias("avg_tmax"))
    return per.join(stations.select("station", "latitude", "longitude"), "station").select(
        "station", "latitude", "longitude", "n", "avg_tmax")


STATION_AVG_TMAX_SQL = """
WITH t AS (SELECT station, COUNT(*) AS n, AVG(value / 10.0) AS avg_tmax FROM weather_obs
           WHERE observation = 'TMAX' AND qflag IS NULL AND value IS NOT NULL GROUP BY station)
SELECT t.station, s.latitude, s.longitude, t.n::BIGINT AS n, t.avg_tmax::DOUBLE AS avg_tmax
FROM t JOIN weather_stations s ON t.station = s.station
"""


def station_avg_tmax_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_avg_tmax(_obs(spark, base_dir), read_table(spark, base_dir, "weather_stations"))


def city_climate(cities: DataFrame, station_tmax: DataFrame, max_area_km2: float = MAX_CITY_AREA_KM2) -> DataFrame:
    """Density of each city up to ``max_area_km2`` beside its nearest station's mean TMAX.

    The nearest station is found with the exact grid search of
    ``nearest_site`` (no all-pairs comparison); equal distances go to the
    smallest station id.
    """
    c = cities.where(F.col("population").isNotNull() & F.col("area").isNotNull()
                     & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()) \
        .withColumn("area_km2", F.col("area") / F.lit(1e6)).where(F.col("area_km2") <= max_area_km2) \
        .withColumn("density", F.try_divide(F.col("population"), F.col("area_km2")))
    near = nearest_site(c, station_tmax, "city_id", "station")
    return c.select("city_id", "name", "density").join(near, "city_id").join(
        station_tmax.select("station", "avg_tmax"), "station").select(
        "city_id", "name", "density", "station", "avg_tmax")


CITY_CLIMATE_SQL = """
WITH t AS (SELECT w.station, s.latitude AS slat, s.longitude AS slon, AVG(value / 10.0) AS avg_tmax
           FROM weather_obs w JOIN weather_stations s ON w.station = s.station
           WHERE observation = 'TMAX' AND qflag IS NULL AND value IS NOT NULL GROUP BY 1, 2, 3),
c AS (SELECT city_id, name, latitude, longitude,
             CASE WHEN area = 0 THEN NULL ELSE population / (area / 1e6) END AS density
      FROM cities WHERE population IS NOT NULL AND area IS NOT NULL AND latitude IS NOT NULL
        AND longitude IS NOT NULL AND area / 1e6 <= 10000),
d AS (SELECT c.city_id, t.station, t.avg_tmax,
             2 * 6371000.0 * asin(sqrt(LEAST(1.0,
               pow(sin((radians(t.slat) - radians(c.latitude)) / 2), 2)
               + cos(radians(c.latitude)) * cos(radians(t.slat))
                 * pow(sin((radians(t.slon) - radians(c.longitude)) / 2), 2)))) AS dist
      FROM c, t)
SELECT c.city_id, c.name, c.density::DOUBLE AS density, b.station, b.avg_tmax::DOUBLE AS avg_tmax
FROM c JOIN (SELECT city_id, arg_min(station, (dist, station)) AS station,
                    arg_min(avg_tmax, (dist, station)) AS avg_tmax FROM d GROUP BY city_id) b
  ON c.city_id = b.city_id
"""


def city_climate_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    stations = station_avg_tmax_tables(spark, base_dir)
    return city_climate(read_table(spark, base_dir, "cities"), stations)
