"""Parse stage for fetched web pages: HTML -> a table of elements.

Each page is parsed once, inside the task that holds it, with Python's
standard lenient ``html.parser``.  The output is one row per element:

``page_id, pos, end, parent, tag, elem_id, classes, attrs, strings, text``

* ``pos`` is the element's 0-based pre-order (document) index in its page and
  ``end`` the largest ``pos`` inside its subtree, so "d is a descendant of a"
  means ``a.pos < d.pos <= a.end``. Selectors become joins and aggregates that
  Spark plans and distributes.
* ``strings`` are the text nodes below the element in order, with entities
  decoded, and ``text`` joins them; only ``strings`` is stored.  Comments and
  script/style contents are neither elements nor text.
* Tags are closed leniently: an end tag closes the nearest open element of
  that name (and anything opened inside it); an unmatched end tag is ignored;
  unclosed elements end where their parent ends.

A page that fails to parse yields a single row with ``tag = '#error'`` and
the message in ``text`` instead of failing the job.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import trim_ws

ERROR_TAG = "#error"

# The parse stage runs in Python workers.  Serializing this module's code by
# value ships the parser with each task, so workers need no installed copy
# of the package (nothing else in the package runs in Python workers).
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

ELEMENT_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
        T.StructField("parent", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("elem_id", T.StringType()),
        T.StructField("classes", T.ArrayType(T.StringType())),
        T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
        T.StructField("strings", T.ArrayType(T.StringType())),
    ]
)

ARROW_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()), ("pos", pa.int32()), ("end", pa.int32()), ("parent", pa.int32()), ("tag", pa.string()),
        ("elem_id", pa.string()), ("classes", pa.list_(pa.string())), ("attrs", pa.map_(pa.string(), pa.string())),
        ("strings", pa.list_(pa.string())),
    ]
)

# Elements that never have content (HTML void elements).
VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Elements whose content is raw text that is not part of the page text.
RAW_TEXT_TAGS = frozenset(["script", "style"])
_ASCII_WS = re.compile("[ \t\n\f\r]+")


def _split_classes(value: str | None) -> list[str]:
    return [token for token in _ASCII_WS.split(value) if token] if value else []


class _ElementCollector(HTMLParser):
    """Builds the pre-order element list of one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements: list[dict] = []
        self.texts: list[str] = []
        self.stack: list[int] = []
        self.open_tags: Counter[str] = Counter()

    def _open(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        pos = len(self.elements)
        attr_map: dict[str, str] = {}
        for key, value in attrs:
            if key not in attr_map:
                attr_map[key] = "" if value is None else value
        self.elements.append(
            {
                "pos": pos,
                "end": pos,
                "parent": self.stack[-1] if self.stack else -1,
                "tag": tag,
                "attrs": attr_map,
                "t0": len(self.texts),
                "t1": len(self.texts),
            }
        )
        return pos

    def _close_top(self) -> None:
        pos = self.stack.pop()
        el = self.elements[pos]
        self.open_tags[el["tag"]] -= 1
        el["end"] = len(self.elements) - 1
        el["t1"] = len(self.texts)

    def handle_starttag(self, tag, attrs):
        pos = self._open(tag, attrs)
        if tag in VOID_TAGS:
            return
        self.stack.append(pos)
        self.open_tags[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs)

    def handle_endtag(self, tag):
        if not self.open_tags[tag]:
            return
        for i in range(len(self.stack) - 1, -1, -1):
            if self.elements[self.stack[i]]["tag"] == tag:
                while len(self.stack) > i:
                    self._close_top()
                return

    def handle_data(self, data):
        if self.stack and self.elements[self.stack[-1]]["tag"] in RAW_TEXT_TAGS:
            return
        if data:
            self.texts.append(data)

    def finish(self) -> None:
        self.close()
        while self.stack:
            self._close_top()


def parse_elements(html: str | None, tags: frozenset[str] | None = None,
                   classes: frozenset[str] | None = None, ids: frozenset[str] | None = None,
                   without_text: frozenset[str] = frozenset()) -> Iterator[dict]:
    """Parse one page into element records (pure Python; used inside tasks).

    With no filter every element is returned; otherwise an element is kept
    when its tag is in ``tags``, one of its class tokens is in ``classes`` or
    its id is in ``ids``. Elements kept only for a tag in ``without_text`` get no strings.
    """
    collector = _ElementCollector()
    if html:
        collector.feed(html)
    collector.finish()
    texts = collector.texts
    filtered = tags is not None or classes is not None or ids is not None
    for el in collector.elements:
        attrs = el["attrs"]
        class_list = _split_classes(attrs.get("class"))
        marked = (classes is not None and not classes.isdisjoint(class_list)) or (ids is not None and attrs.get("id") in ids)
        if filtered and not marked and not (tags is not None and el["tag"] in tags):
            continue
        yield {
            "pos": el["pos"],
            "end": el["end"],
            "parent": el["parent"],
            "tag": el["tag"],
            "elem_id": attrs.get("id"),
            "classes": class_list,
            "attrs": list(attrs.items()),
            "strings": [] if el["tag"] in without_text and not marked else texts[el["t0"] : el["t1"]],
        }


# Element rows are handed back to Spark when this many rows or characters have
# gathered, so large pages never build one huge batch in a Python worker.
OUTPUT_ROWS, OUTPUT_CHARS = 20_000, 8_000_000


def _parse_batches(tags: frozenset[str] | None, classes: frozenset[str] | None, ids: frozenset[str] | None,
                   without_text: frozenset[str]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        chars = 0
        for batch in batches:
            for page_id, html in zip(batch.column("page_id").to_pylist(), batch.column("html")):
                try:
                    for el in parse_elements(html.as_py(), tags, classes, ids, without_text):
                        rows.append({"page_id": page_id, **el})
                        chars += sum(map(len, el["strings"]))
                        if len(rows) >= OUTPUT_ROWS or chars >= OUTPUT_CHARS:
                            yield pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)
                            rows, chars = [], 0
                except Exception as exc:  # a broken page is reported, not fatal
                    message = f"{type(exc).__name__}: {exc}"
                    rows.append({"page_id": page_id, "pos": -1, "end": -1, "parent": -1, "tag": ERROR_TAG, "classes": [], "attrs": [], "strings": [message]})
        if rows:
            yield pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)

    return run


def unique_pages(pages: DataFrame) -> DataFrame:
    """One row per ``page_id``; rows sharing a page_id are copies of one fetch."""
    return pages.select("page_id", "html").dropDuplicates(["page_id"])


def with_text(elements: DataFrame) -> DataFrame:
    """The stored element table with its column ``text``."""
    return elements.withColumn("text", F.array_join("strings", ""))


def page_elements(pages: DataFrame, tags: Iterable[str] | None = None, classes: Iterable[str] | None = None,
                  ids: Iterable[str] | None = None, without_text: Iterable[str] = ()) -> DataFrame:
    """The element table of ``pages`` (columns ``page_id`` and ``html``, one row per page).

    ``tags``, ``classes`` and ``ids`` limit the output to the elements a job
    needs (an element is kept if it matches any of them); positions and
    subtree ranges still count every element, so they are comparable across
    calls. ``without_text`` names tags whose text nobody reads, such as the
    table around its cells, so that text isn't stored again for each of them.
    """
    def frozen(values: Iterable[str] | None) -> frozenset[str] | None:
        return frozenset(values) if values is not None else None

    wanted_tags = frozenset(t.lower() for t in tags) if tags is not None else None
    if wanted_tags is None and (classes is not None or ids is not None):
        wanted_tags = frozenset()
    parse = _parse_batches(wanted_tags, frozen(classes), frozen(ids), frozenset(without_text))
    return with_text(pages.select("page_id", "html").mapInArrow(parse, ELEMENT_SCHEMA))


def staged_elements(pages: DataFrame, path: str, tags: Iterable[str] | None = None,
                    classes: Iterable[str] | None = None, ids: Iterable[str] | None = None,
                    without_text: Iterable[str] = (), watch: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Parse each distinct page once, write the element table to ``path`` and read it back.

    Copies of a page are dropped first, within each task before the shuffle.
    The pages are then dealt to as many tasks as a shuffle has partitions:
    parsing costs far more than moving them, and adaptive execution would
    leave pages of a few megabytes in one task.

    Extractors reference the element table several times; without this
    step each reference would parse every page again.  The written table
    (in shared storage) also cuts the lineage, so a lost executor costs a
    re-read, not a re-parse, and the reader gets exact size statistics for
    join planning. ``watch`` may add an observation to the distinct pages.
    """
    spark = pages.sparkSession
    distinct = unique_pages(pages)
    spread = (watch(distinct) if watch else distinct).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    page_elements(spread, tags, classes, ids, without_text).drop("text").write.mode("overwrite").parquet(path)
    return read_elements(spark, path)


def read_elements(spark: SparkSession, path: str) -> DataFrame:
    """The element table that :func:`staged_elements` wrote to ``path``."""
    return with_text(spark.read.schema(ELEMENT_SCHEMA).parquet(path))


# ---------------------------------------------------------------------------
# Column helpers over the element table


def has_class(token: str, classes: Column | str = "classes") -> Column:
    """True when the element's class tokens include ``token`` (case-sensitive)."""
    col = F.col(classes) if isinstance(classes, str) else classes
    return F.array_contains(col, token)


def stripped_text(strings: Column | str = "strings") -> Column:
    """Text nodes trimmed, empty ones dropped, the rest joined with no separator."""
    col = F.col(strings) if isinstance(strings, str) else strings
    return F.array_join(F.filter(F.transform(col, lambda s: trim_ws(s)), lambda s: s != ""), "")


def trimmed_text(text: Column | str = "text") -> Column:
    """All descendant text, trimmed of Unicode whitespace at both ends."""
    return trim_ws(F.col(text) if isinstance(text, str) else text)


def first_per_page(elements: DataFrame, prefix: str, *extra: str) -> DataFrame:
    """The first element (lowest ``pos``) of each page, columns renamed with ``prefix``.

    A grouped min over a struct: partial aggregation keeps the shuffle to one
    small row per page and task.
    """
    fields = ["pos", "end", *extra]
    picked = elements.groupBy("page_id").agg(F.min(F.struct(*[F.col(f) for f in fields])).alias("_m"))
    return picked.select("page_id", *[F.col(f"_m.{f}").alias(f"{prefix}{f}") for f in fields])
