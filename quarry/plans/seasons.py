"""Typed records from scraped sports pages: season tables per team, and each player's season in numbers.

Scraped cells are text of any kind. Each reader below takes exactly the forms
it names and gives null for everything else, and rows with unreadable fields
are set apart instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.arrays import cells_to_record
from quarry.operators.extraction import key_values, records
from quarry.operators.html import staged_elements
from quarry.plans.scraping import FACT_TAGS, MATCH_FIELDS, RECORD_CLASSES, html_table_ragged
from quarry.session import run_dir, written_once
from quarry.sources.files import write_parquet, write_split
from quarry.sources.tables import read_table

MATCHES_ID = "player-matches"
RECENT_MATCHES = 5


def whole_number(text: Column, max_digits: int = 18) -> Column:
    """Text of 1 to ``max_digits`` ASCII digits as a number, else null."""
    return F.when(text.rlike(rf"^[0-9]{{1,{max_digits}}}\z"), text).cast("bigint")


def decimal_number(text: Column, max_digits: str = "") -> Column:
    """ASCII digits with an optional point and more digits as a number, else null."""
    return F.when(text.rlike(rf"^[0-9]{{1,{max_digits}}}(\.[0-9]+)?\z"), text).cast("double")


# ---------------------------------------------------------------------------
# Season tables

SEASON_COUNTS = {"apps": "Apps", "goals": "Goals", "assists": "Assists", "yellow_cards": "Yel", "red_cards": "Red"}


def season_records(cells: DataFrame) -> DataFrame:
    """One typed record per table row from its cells ``page_id, row, col, header, value``.

    ``problems`` names the fields that are missing or unreadable.
    """
    rows = cells.groupBy("page_id", "row").agg(F.array_sort(F.collect_list(F.struct("col", "header", "value"))).alias("cells"))
    record = rows.withColumn("record", cells_to_record(F.col("cells.value"), F.col("cells.header")))
    value = F.col("record").getItem
    team = value("Team")
    fields = {"team": F.when(team != "", team)}
    fields |= {name: whole_number(value(header)) for name, header in SEASON_COUNTS.items()}
    fields["rating"] = decimal_number(value("Rating"))
    typed = record.select("page_id", "row", *[field.alias(name) for name, field in fields.items()])
    return typed.withColumn("problems", F.array_compact(F.array(*[F.when(F.col(name).isNull(), name) for name in fields])))


def load_season_records(cells: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write complete records as one table and the others as a quarantine table; return both."""
    return write_split(season_records(cells).withColumn("complete", F.size("problems") == 0), f"{out_dir}/records", "complete")


def season_stats_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team rows of all scraped season tables as typed records, complete or not."""
    complete, quarantined = load_season_records(html_table_ragged(spark, data_dir), run_dir(spark, "season-records"))
    return complete.unionByName(quarantined)


# ---------------------------------------------------------------------------
# Player form


def typed_matches(matches: DataFrame) -> DataFrame:
    """Match records with ``day``, ``minutes_played`` and ``score_given`` as typed values, and the names of unreadable fields.

    A date reads ``dd-MM-yy`` and lies in this century, minutes may end with
    an apostrophe, and a rating has at most two digits before the point.
    """
    date, minutes = F.col("date"), F.regexp_replace("minutes", r"(?<=[0-9])'\z", "")
    iso = F.regexp_replace(F.when(date.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{2}\z"), date), r"^(..)-(..)-(..)$", "20$3-$2-$1")
    typed = {"day": ("date", iso.try_cast("date")), "minutes_played": ("minutes", whole_number(minutes, 3)), "score_given": ("rating", decimal_number(F.col("rating"), "2"))}
    out = matches.select("*", *[value.alias(name) for name, (_, value) in typed.items()])
    return out.withColumn("unreadable", F.array_compact(F.array(*[F.when(F.col(name).isNull(), field) for name, (field, _) in typed.items()])))


def latest_pages(pages: DataFrame, holding: DataFrame) -> DataFrame:
    """``url, page_id``: of each url's pages among ``holding``, the one fetched last, ties to the larger page_id."""
    fetched = pages.select("page_id", "url", "fetched_at").dropDuplicates(["page_id"]).join(holding.select("page_id"), "page_id", "left_semi")
    return fetched.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id"))["page_id"].alias("page_id"))


def season_form(players: DataFrame, names: DataFrame, matches: DataFrame) -> DataFrame:
    """Matches, minutes, mean rating weighted by minutes and mean of the latest ratings, for every player page.

    ``players`` holds ``url, page_id``; ``names`` ``page_id, name``; ``matches`` the typed records.
    """
    rated = F.col("day").isNotNull() & F.col("score_given").isNotNull()
    latest = Window.partitionBy("page_id", rated).orderBy(F.desc("day"), F.asc("idx"))
    recent = rated & (F.row_number().over(latest) <= RECENT_MATCHES)
    weight = F.when(F.col("score_given").isNotNull(), F.col("minutes_played"))
    totals = matches.withColumns({"recent": F.when(recent, F.col("score_given")), "weight": weight}).groupBy("page_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("minutes_played").alias("minutes"),
        F.try_divide(F.sum(F.col("score_given") * F.col("weight")), F.sum("weight")).alias("avg_rating"),
        F.avg("recent").alias("recent_rating"),
    )
    joined = players.join(names, "page_id", "left").join(totals, "page_id", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "url", "page_id", "name", F.coalesce("matches", zero).alias("matches"), F.coalesce("minutes", zero).alias("minutes"), "avg_rating", "recent_rating"
    )


def report_season_form(pages: DataFrame, out_dir: str) -> DataFrame:
    """Season form of each player url; writes the typed match records, and those with an unreadable field again as a report."""
    elements = staged_elements(pages, f"{out_dir}/elements", FACT_TAGS, RECORD_CLASSES, [MATCHES_ID], without_text=["div"])
    players = written_once(latest_pages(pages, elements.filter(F.col("elem_id") == MATCHES_ID)), "player-pages")
    current = elements.join(players.select("page_id"), "page_id", "left_semi")
    path = write_parquet(typed_matches(records(current, MATCHES_ID, "match-row", MATCH_FIELDS)), f"{out_dir}/matches")
    matches = pages.sparkSession.read.parquet(path)
    write_parquet(matches.filter(F.size("unreadable") > 0), f"{out_dir}/unreadable_matches")
    names = key_values(current).filter(F.col("attribute") == "Name:").groupBy("page_id").agg(F.max_by("value", "pos").alias("name"))
    return season_form(players, names, matches)


def player_season_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes, average rating and recent form of every scraped player."""
    return report_season_form(read_table(spark, data_dir, "web_pages"), run_dir(spark, "player-form"))
