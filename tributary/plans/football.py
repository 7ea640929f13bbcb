"""Football results: a bronze, silver and gold pipeline over match-result CSV lines.

Bronze keeps each line under a fixed schema (round text that is no whole number
is rescued as JSON), silver types the score and the date text, and gold tables
count outcomes, wins and a team's record per calendar year. Every gold table is
one partially aggregated group-by over silver, so a hot team or year costs one
row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.session import work_dir
from tributary.sources.tables import table, table_path
from tributary.streaming.files import drain_to_files, file_stream

DECADES = ["2000s", "2010s"]
# The team the per-team reports describe.
TEAM = "Quarry Borough FC"

RAW_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("round", T.StringType()),
        T.StructField("match_date", T.StringType()),
        T.StructField("team_1", T.StringType()),
        T.StructField("ft", T.StringType()),
        T.StructField("team_2", T.StringType()),
    ]
)
BRONZE_COLS = ["decade", "source_file", "line_no", "round", "match_date", "team_1", "ft", "team_2", "_rescued_data"]
SILVER_COLS = [
    "source_file", "line_no", "round", "team1", "team2", "score_t1", "score_t2",
    "day_of_week", "month", "day", "year",
]


def _whole_number(text: Column) -> Column:
    return F.when(text.rlike(r"^\s*[0-9]+\s*$"), F.expr("try_cast(trim(round) AS INT)"))


def to_bronze(raw: DataFrame, decades: list[str] = DECADES) -> DataFrame:
    """Keep the lines of the given decades under the bronze schema.

    ``round`` becomes an integer when its text is a whole number; other text is
    kept aside as ``{"round": text}`` in ``_rescued_data``. The decade filter is a
    prefix predicate on ``source_file`` and reaches the scan.
    """
    keep = None
    for d in decades:
        c = F.col("source_file").startswith(f"{d}/")
        keep = c if keep is None else keep | c
    rnd = _whole_number(F.col("round"))
    rescued = F.when(
        F.col("round").isNotNull() & rnd.isNull(), F.to_json(F.struct(F.col("round").alias("round")))
    )
    return raw.where(keep).select(
        F.substring_index("source_file", "/", 1).alias("decade"),
        "source_file",
        "line_no",
        rnd.alias("round"),
        "match_date",
        "team_1",
        "ft",
        "team_2",
        rescued.alias("_rescued_data"),
    )


def to_silver(bronze: DataFrame) -> DataFrame:
    """Type the score and date: ``h-a`` becomes two integers, ``Sat Aug 15 1992`` four parts."""
    score_ok = F.col("ft").rlike(r"^[0-9]+-[0-9]+$")
    parts = F.split(F.col("match_date"), " ")

    def part(i: int) -> Column:
        return F.try_element_at(parts, F.lit(i))

    def score(i: int) -> Column:
        return F.when(score_ok, F.split(F.col("ft"), "-").getItem(i)).try_cast("int")

    return bronze.select(
        "source_file",
        "line_no",
        "round",
        F.col("team_1").alias("team1"),
        F.col("team_2").alias("team2"),
        score(0).alias("score_t1"),
        score(1).alias("score_t2"),
        part(1).alias("day_of_week"),
        part(2).alias("month"),
        part(3).try_cast("int").alias("day"),
        part(4).try_cast("int").alias("year"),
    )


def silver_of(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows computed directly from the stored lines (the batch path)."""
    return to_silver(to_bronze(table(spark, root, "match_results")))


def stream_bronze(spark: SparkSession, source: str, target: str, checkpoint: str) -> dict[str, str]:
    """Stream the lines under ``source`` into one bronze table per decade.

    Each decade is its own streaming query with its own checkpoint and file sink,
    so both tables are exactly-once across stops and restarts. Returns the table
    path per decade.
    """
    paths = {}
    for d in DECADES:
        lines = file_stream(spark, source, RAW_SCHEMA)
        path = f"{target}/bronze_{d}"
        drain_to_files(to_bronze(lines, [d]), path, f"{checkpoint}/bronze_{d}")
        paths[d] = path
    return paths


def match_bronze_stream(spark: SparkSession, root: str) -> DataFrame:
    """Both decade bronze tables after streaming every stored line once."""
    base = work_dir(spark, "match_bronze")
    paths = stream_bronze(spark, table_path(root, "match_results"), base, f"{base}/_checkpoints")
    tables = [spark.read.parquet(p).select(*BRONZE_COLS) for p in paths.values()]
    return tables[0].unionByName(tables[1])


def match_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver table: the two bronze tables unioned, typed and written."""
    base = work_dir(spark, "match_silver")
    paths = stream_bronze(spark, table_path(root, "match_results"), base, f"{base}/_checkpoints")
    bronze = spark.read.parquet(paths[DECADES[0]]).unionByName(spark.read.parquet(paths[DECADES[1]]))
    silver_path = f"{base}/silver"
    to_silver(bronze).write.mode("overwrite").parquet(silver_path)
    return spark.read.parquet(silver_path).select(*SILVER_COLS)


def blowouts(silver: DataFrame, margin: int = 5) -> DataFrame:
    """Rows won by ``margin`` goals or more by either side."""
    return silver.where(
        (F.col("score_t1") >= F.col("score_t2") + margin) | (F.col("score_t2") >= F.col("score_t1") + margin)
    )


def match_blowouts(spark: SparkSession, root: str) -> DataFrame:
    """Games won by five goals or more."""
    return blowouts(silver_of(spark, root), 5)


def outcomes_per_year(silver: DataFrame) -> DataFrame:
    """Games, draws, home wins and away wins per calendar year."""
    s1, s2 = F.col("score_t1"), F.col("score_t2")
    return silver.groupBy("year").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(s1 == s2).alias("draws"),
        F.count_if(s1 > s2).alias("home_wins"),
        F.count_if(s2 > s1).alias("away_wins"),
    )


def match_outcomes_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar year: games played, draws, home wins and away wins."""
    return outcomes_per_year(silver_of(spark, root))


def wins_per_year(silver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Home wins per (year, home team) and away wins per (year, away team)."""
    s1, s2 = F.col("score_t1"), F.col("score_t2")
    home = (
        silver.where(s1 > s2)
        .groupBy("year", F.col("team1").alias("team"))
        .agg(F.count(F.lit(1)).alias("wins"))
        .select("year", "team", F.lit("home").alias("venue"), "wins")
    )
    away = (
        silver.where(s2 > s1)
        .groupBy("year", F.col("team2").alias("team"))
        .agg(F.count(F.lit(1)).alias("wins"))
        .select("year", "team", F.lit("away").alias("venue"), "wins")
    )
    return home, away


def match_wins_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Home and away wins per team and year, written as two gold tables and read together."""
    home, away = wins_per_year(silver_of(spark, root))
    base = work_dir(spark, "match_wins")
    home.write.mode("overwrite").parquet(f"{base}/home_wins")
    away.write.mode("overwrite").parquet(f"{base}/away_wins")
    return spark.read.parquet(f"{base}/home_wins").unionByName(spark.read.parquet(f"{base}/away_wins"))


def team_report(silver: DataFrame, team: str) -> DataFrame:
    """One team's record per year: games, home and away wins and draws, goals scored."""
    home = F.col("team1") == team
    away = F.col("team2") == team
    s1, s2 = F.col("score_t1"), F.col("score_t2")
    goals = F.when(home, F.coalesce(s1, F.lit(0))).otherwise(0) + F.when(away, F.coalesce(s2, F.lit(0))).otherwise(0)
    return (
        silver.where(home | away)
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.count_if(home & (s1 > s2)).alias("home_wins"),
            F.count_if(away & (s2 > s1)).alias("away_wins"),
            F.count_if(home & (s1 == s2)).alias("home_draws"),
            F.count_if(away & (s1 == s2)).alias("away_draws"),
            F.sum(goals.cast("bigint")).alias("goals"),
        )
    )


def match_team_report(spark: SparkSession, root: str) -> DataFrame:
    """The chosen team's record per calendar year."""
    return team_report(silver_of(spark, root), TEAM)


def big_wins(silver: DataFrame, team: str, margin: int = 4) -> DataFrame:
    """Distinct games ``team`` won by ``margin`` goals or more, home or away."""
    s1, s2 = F.col("score_t1"), F.col("score_t2")
    won = ((F.col("team1") == team) & (s1 >= s2 + margin)) | ((F.col("team2") == team) & (s2 >= s1 + margin))
    return silver.where(won).distinct()


def match_team_big_wins(spark: SparkSession, root: str) -> DataFrame:
    """Games the chosen team won by four goals or more."""
    return big_wins(silver_of(spark, root), TEAM, 4)


MATCH_SILVER_SQL = """
SELECT source_file, line_no,
  CASE WHEN regexp_matches(round, '^\\s*[0-9]+\\s*$') THEN TRY_CAST(trim(round) AS INTEGER) END AS round,
  team_1 AS team1, team_2 AS team2,
  CASE WHEN regexp_matches(ft, '^[0-9]+-[0-9]+$') THEN TRY_CAST(split_part(ft, '-', 1) AS INTEGER) END AS score_t1,
  CASE WHEN regexp_matches(ft, '^[0-9]+-[0-9]+$') THEN TRY_CAST(split_part(ft, '-', 2) AS INTEGER) END AS score_t2,
  string_split(match_date, ' ')[1] AS day_of_week,
  string_split(match_date, ' ')[2] AS month,
  TRY_CAST(string_split(match_date, ' ')[3] AS INTEGER) AS day,
  TRY_CAST(string_split(match_date, ' ')[4] AS INTEGER) AS year
FROM match_results
WHERE starts_with(source_file, '2000s/') OR starts_with(source_file, '2010s/')
"""

MATCH_OUTCOMES_PER_YEAR_SQL = f"""
WITH s AS ({MATCH_SILVER_SQL})
SELECT year, COUNT(*) AS games,
  COUNT(*) FILTER (WHERE score_t1 = score_t2) AS draws,
  COUNT(*) FILTER (WHERE score_t1 > score_t2) AS home_wins,
  COUNT(*) FILTER (WHERE score_t2 > score_t1) AS away_wins
FROM s GROUP BY year
"""

MATCH_BLOWOUTS_SQL = f"""
WITH s AS ({MATCH_SILVER_SQL})
SELECT * FROM s WHERE score_t1 > score_t2 + 4 OR score_t2 > score_t1 + 4
"""

MATCH_WINS_PER_YEAR_SQL = f"""
WITH s AS ({MATCH_SILVER_SQL})
SELECT year, team1 AS team, 'home' AS venue, COUNT(*) AS wins FROM s WHERE score_t1 > score_t2 GROUP BY 1, 2
UNION ALL
SELECT year, team2 AS team, 'away' AS venue, COUNT(*) AS wins FROM s WHERE score_t2 > score_t1 GROUP BY 1, 2
"""

MATCH_TEAM_REPORT_SQL = f"""
WITH s AS ({MATCH_SILVER_SQL})
SELECT year, COUNT(*) AS games,
  COUNT(*) FILTER (WHERE team1 = '{TEAM}' AND score_t1 > score_t2) AS home_wins,
  COUNT(*) FILTER (WHERE team2 = '{TEAM}' AND score_t2 > score_t1) AS away_wins,
  COUNT(*) FILTER (WHERE team1 = '{TEAM}' AND score_t1 = score_t2) AS home_draws,
  COUNT(*) FILTER (WHERE team2 = '{TEAM}' AND score_t1 = score_t2) AS away_draws,
  CAST(COALESCE(SUM(CASE WHEN team1 = '{TEAM}' THEN score_t1 END), 0)
     + COALESCE(SUM(CASE WHEN team2 = '{TEAM}' THEN score_t2 END), 0) AS BIGINT) AS goals
FROM s WHERE team1 = '{TEAM}' OR team2 = '{TEAM}'
GROUP BY year
"""

MATCH_TEAM_BIG_WINS_SQL = f"""
WITH s AS ({MATCH_SILVER_SQL})
SELECT DISTINCT * FROM s
WHERE (team1 = '{TEAM}' AND score_t1 > score_t2 + 3) OR (team2 = '{TEAM}' AND score_t2 > score_t1 + 3)
"""


# ---------------------------------------------------------------- league table

MATCH_LEAGUE_TABLE_SQL = r"""
WITH lines AS (SELECT DISTINCT ON (source_file, line_no) * FROM match_results),
played AS (
  SELECT split_part(source_file, '/', 2) AS season, regexp_replace(split_part(source_file, '/', 3), '\.csv$', '') AS league,
         trim(team_1) AS home, trim(team_2) AS away, CAST(split_part(ft, '-', 1) AS BIGINT) AS h, CAST(split_part(ft, '-', 2) AS BIGINT) AS a
  FROM lines WHERE regexp_full_match(ft, '[0-9]+-[0-9]+')),
sides AS (
  SELECT season, league, home AS team, h AS f, a AS g FROM played UNION ALL SELECT season, league, away, a, h FROM played),
totals AS (
  SELECT season, league, team, count(*) AS played, count(*) FILTER (f > g) AS won, count(*) FILTER (f = g) AS drawn, count(*) FILTER (f < g) AS lost,
         CAST(sum(f) AS BIGINT) AS goals_for, CAST(sum(g) AS BIGINT) AS goals_against
  FROM sides WHERE team IS NOT NULL AND league NOT LIKE '%.cup' GROUP BY ALL)
SELECT season, league, team,
       CAST(rank() OVER (PARTITION BY season, league ORDER BY 3 * won + drawn DESC, goals_for - goals_against DESC, goals_for DESC) AS INT) AS position,
       played, won, drawn, lost, goals_for, goals_against, 3 * won + drawn AS points
FROM totals
"""


def league_table(lines: DataFrame) -> DataFrame:
    """Standings of every league season: each match counts once for either team, cups are left out."""
    path = F.split("source_file", "/")
    silver = to_silver(lines.dropDuplicates(["source_file", "line_no"])).where("score_t1 IS NOT NULL AND score_t2 IS NOT NULL")
    sides = F.array(
        F.struct(F.trim("team1").alias("team"), F.col("score_t1").cast("bigint").alias("own"), F.col("score_t2").cast("bigint").alias("other")),
        F.struct(F.trim("team2").alias("team"), F.col("score_t2").cast("bigint").alias("own"), F.col("score_t1").cast("bigint").alias("other")),
    )
    rows = silver.select(F.get(path, F.lit(1)).alias("season"), F.regexp_replace(F.get(path, F.lit(2)), r"\.csv$", "").alias("league"), F.explode(sides).alias("s"))
    totals = (
        rows.select("season", "league", "s.*")
        .where(F.col("team").isNotNull() & ~F.col("league").endswith(".cup"))
        .groupBy("season", "league", "team")
        .agg(
            F.count(F.lit(1)).alias("played"),
            F.count_if(F.col("own") > F.col("other")).alias("won"),
            F.count_if(F.col("own") == F.col("other")).alias("drawn"),
            F.count_if(F.col("own") < F.col("other")).alias("lost"),
            F.sum("own").alias("goals_for"),
            F.sum("other").alias("goals_against"),
        )
        .withColumn("points", 3 * F.col("won") + F.col("drawn"))
    )
    order = [F.desc("points"), F.desc(F.col("goals_for") - F.col("goals_against")), F.desc("goals_for")]
    position = F.rank().over(Window.partitionBy("season", "league").orderBy(*order))  # a league has a few dozen teams
    return totals.select("season", "league", "team", position.alias("position"), "played", "won", "drawn", "lost", "goals_for", "goals_against", "points")


def match_league_table(spark: SparkSession, root: str) -> DataFrame:
    return league_table(table(spark, root, "match_results"))


# ---------------------------------------------------------------- reference SQL of the bronze tables

MATCH_BRONZE_STREAM_SQL = """
SELECT source_file[:5] AS decade, source_file, line_no, TRY_CAST(CASE WHEN regexp_full_match(trim(round), '[+-]?[0-9]+') THEN trim(round) END AS INTEGER) AS round,
       match_date, team_1, ft, team_2,
       CASE WHEN NOT regexp_full_match(trim(round), '[+-]?[0-9]+') THEN CAST(json_object('round', round) AS VARCHAR) END AS _rescued_data
FROM match_results WHERE source_file[:6] IN ('2000s/', '2010s/')
"""
