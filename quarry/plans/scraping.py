"""Jobs over fetched web pages: element queries, tables, records and player profiles.

Every job parses each page once (the shared parse
stage, limited to the tags it needs) and then works on the element table
with joins and aggregates keyed by ``page_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.extraction import (
    cards,
    definition_list,
    element_census,
    first_match,
    key_values,
    records,
    section_items,
    table_ragged,
    table_with_header,
    text_fallback,
)
from quarry.operators.html import ERROR_TAG, staged_elements
from quarry.session import run_dir
from quarry.sources.files import write_parquet
from quarry.sources.tables import read_table

MATCH_FIELDS = [
    ("date", "m-date"),
    ("home_team", "m-home"),
    ("away_team", "m-away"),
    ("score", "m-score"),
    ("minutes", "m-minutes"),
    ("rating", "m-rating"),
]
CARD_FIELDS = [
    ("category", "h3", "qf-headline"),
    ("rank", "span", "qf-value--large"),
    ("description", "p", "qf-footnote"),
]


def _elements(spark: SparkSession, data_dir: str, job: str, tags=None, classes=None, ids=None, without_text=()) -> DataFrame:
    """The element table of the distinct pages, parsed once and staged in the job's run folder."""
    pages = read_table(spark, data_dir, "web_pages")
    return staged_elements(pages, f"{run_dir(spark, job)}/elements", tags, classes, ids, without_text)


def html_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ``div`` with class token ``ad`` on every page; pages without one are reported."""
    page_ids = read_table(spark, data_dir, "web_pages").select("page_id").distinct()
    elements = _elements(spark, data_dir, "first-match", ["div"])
    return first_match(page_ids, elements, "div", cls="ad")


def html_element_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every div of every page with its index, class list and the page's div count."""
    return element_census(_elements(spark, data_dir, "element-census", ["div"]), "div")


TABLE_TAGS = ["div", "table", "tbody", "tr", "td", "th"]
AROUND_CELLS = ["div", "table", "tbody", "tr"]


def html_table_with_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_with_header(_elements(spark, data_dir, "table-with-header", TABLE_TAGS, without_text=AROUND_CELLS), "box")


def html_table_ragged(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_ragged(_elements(spark, data_dir, "table-ragged", TABLE_TAGS, without_text=AROUND_CELLS), "box", colspan=False)


def html_table_colspan(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_ragged(_elements(spark, data_dir, "table-colspan", TABLE_TAGS, without_text=AROUND_CELLS), "box", colspan=True)


RECORD_CLASSES = ["match-row"] + [token for _, token in MATCH_FIELDS]


def html_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One match record per ``div.match-row`` inside ``#player-matches``; missing fields are N/A."""
    elements = _elements(spark, data_dir, "records", classes=RECORD_CLASSES, ids=["player-matches"])
    return records(elements, "player-matches", "match-row", MATCH_FIELDS)


def html_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category, rank and description of every ``a.qf-link`` card, with incomplete cards reported."""
    classes = ["qf-link"] + [token for _, _, token in CARD_FIELDS]
    return cards(_elements(spark, data_dir, "cards", classes=classes), "a", "qf-link", CARD_FIELDS)


FACT_TAGS = ["div", "span", "a", "img"]


def html_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_values(_elements(spark, data_dir, "key-values", FACT_TAGS, without_text=["div"]))


def html_text_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_fallback(_elements(spark, data_dir, "text-fallback", FACT_TAGS, without_text=["div"]))


def html_definition_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return definition_list(_elements(spark, data_dir, "definition-list", ["dt", "dd"]))


SECTION_TAGS = ["div", "h3", "li"]
SECTION_CLASSES = ["attr", "lvl"]


def html_section_items(spark: SparkSession, data_dir: str) -> DataFrame:
    items = section_items(_elements(spark, data_dir, "section-items", SECTION_TAGS, SECTION_CLASSES, without_text=["div"]))
    return items.select("page_id", "section", "idx", "attribute", "level")


def scrape_profiles(spark: SparkSession, pages: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Whole profile-scraping job over ``pages`` (``page_id, url, html``).

    Parses each page once (the element table is staged under ``out_dir``), writes the facts, positions, match records and
    section items as four Parquet tables keyed by ``page_id``, and returns
    ``(profiles, failures)``: one profile row per page holding an
    ``info-table`` box, and the pages whose HTML could not be parsed.
    """
    elements = staged_elements(
        pages,
        f"{out_dir}/elements",
        sorted({*FACT_TAGS, "dt", "dd", *SECTION_TAGS}),
        sorted({*RECORD_CLASSES, *SECTION_CLASSES}),
        ["player-matches"],
        without_text=["div"],
    )

    facts = key_values(elements)
    positions = definition_list(elements)
    matches = records(elements, "player-matches", "match-row", MATCH_FIELDS)
    sections = section_items(elements)
    failures = elements.filter(F.col("tag") == ERROR_TAG).select("page_id", F.col("text").alias("error"))

    facts_path = write_parquet(facts, f"{out_dir}/facts")
    positions_path = write_parquet(positions, f"{out_dir}/positions")
    matches_path = write_parquet(matches, f"{out_dir}/matches")
    sections_path = write_parquet(sections, f"{out_dir}/section_items")
    failures_path = write_parquet(failures, f"{out_dir}/failures")

    boxes = (
        elements.filter((F.col("tag") == "div") & F.array_contains("classes", "info-table"))
        .select("page_id").distinct()
    )
    boxes_path = write_parquet(boxes, f"{out_dir}/profile_pages")
    urls = pages.select("page_id", "url").dropDuplicates(["page_id"])
    profiles_base = spark.read.parquet(boxes_path).join(urls, "page_id")

    facts_t = spark.read.parquet(facts_path)
    fact_map = (
        facts_t.groupBy("page_id", "attribute")
        .agg(F.max_by("value", "pos").alias("value"))
        .groupBy("page_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("attribute", "value"))).alias("facts"))
    )
    match_counts = spark.read.parquet(matches_path).groupBy("page_id").agg(F.count(F.lit(1)).cast("int").alias("_m"))
    sec = spark.read.parquet(sections_path)

    def attr_list(name: str) -> DataFrame:
        return (
            sec.filter(F.col("section") == name)
            .groupBy("page_id")
            .agg(F.array_sort(F.collect_list(F.struct("l_pos", "attribute"))).alias("_items"))
            .select("page_id", F.transform("_items", lambda x: x["attribute"]).alias(f"_{name.lower()}"))
        )

    empty = F.array().cast("array<string>")
    profiles = (
        profiles_base.join(fact_map, "page_id", "left")
        .join(spark.read.parquet(positions_path), "page_id", "left")
        .join(match_counts, "page_id", "left")
        .join(attr_list("Strengths"), "page_id", "left")
        .join(attr_list("Weaknesses"), "page_id", "left")
        .select(
            "page_id",
            "url",
            F.col("facts")["Name:"].alias("name"),
            F.coalesce("facts", F.create_map().cast("map<string,string>")).alias("facts"),
            "main_position",
            "other_positions",
            F.coalesce("_m", F.lit(0)).cast("int").alias("matches"),
            F.coalesce("_strengths", empty).alias("strengths"),
            F.coalesce("_weaknesses", empty).alias("weaknesses"),
        )
    )
    return profiles, spark.read.parquet(failures_path)


def player_profile_scrape(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = read_table(spark, data_dir, "web_pages")
    profiles, _ = scrape_profiles(spark, pages, run_dir(spark, "player-profiles"))
    return profiles


PAGE_REFETCH_CHANGES_SQL = """
WITH p AS (SELECT DISTINCT page_id, url, fetched_at, html FROM web_pages)
SELECT url, count(DISTINCT page_id) AS fetches, count(DISTINCT html) AS versions,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM p GROUP BY url HAVING count(DISTINCT page_id) >= 2
"""


def page_refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs fetched under two or more page ids: fetch count, distinct contents, first and last fetch.

    Page contents are compared by their SHA-256 digest, so the shuffle moves
    32-byte digests instead of whole pages; pages are first reduced to one row
    per page_id with a partial aggregate.
    """
    pages = read_table(spark, data_dir, "web_pages").select(
        "page_id", "url", "fetched_at", F.sha2("html", 256).alias("digest")
    ).dropDuplicates(["page_id"])
    per_url = pages.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.countDistinct("digest").alias("versions"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    return per_url.filter(F.col("fetches") >= 2)
