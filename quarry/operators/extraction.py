"""Extractors over the element table of :mod:`quarry.operators.html`.

Each function takes an element table (``page_elements`` output holding at
least the tags it needs) and returns tidy rows keyed by ``page_id`` and a
document-order position.  Selection ("first div of class X", "descendants of
that table", "later siblings") is expressed as equi-joins on ``page_id`` and
blocks of element positions, windows
per page and grouped minima, so the work is planned and distributed by Spark
rather than done page by page in Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.html import first_per_page, has_class, stripped_text, trimmed_text


def _tag(tag: str) -> Column:
    return F.col("tag") == tag


def _levels(longest: Column) -> Column:
    """0, 1, ... up to the level of the largest block that fits into ``longest`` positions."""
    return F.sequence(F.lit(0), F.floor(F.log2(longest)).cast("int"))


def _blocks(first: Column, last: Column) -> Column:
    """The positions from ``first`` to ``last`` as few aligned blocks: block ``k`` of level ``l`` starts at ``k * 2**l``.

    Of each level only the two outermost blocks can be among them, and only
    if the next larger block around them reaches out of the range.
    """
    def inside(level: Column, block: Column) -> Column:
        size = F.call_function("shiftleft", F.lit(1).cast("bigint"), level)
        return (block * size >= first) & ((block + 1) * size - 1 <= last)

    def ends(level: Column) -> Column:
        size = F.call_function("shiftleft", F.lit(1).cast("bigint"), level)
        low, high = F.floor((first + size - 1) / size), F.floor((last + 1) / size) - 1
        both = F.array_distinct(F.array(low.cast("bigint"), high.cast("bigint")))
        kept = F.filter(both, lambda k: inside(level, k) & ~inside(level + 1, F.floor(k / 2).cast("bigint")))
        return F.transform(kept, lambda k: F.struct(level.alias("level"), k.alias("block")))

    return F.flatten(F.transform(_levels(last - first + 1), ends))


def _descendants(outer: DataFrame, prefix: str, inner: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Rows of ``inner`` inside the subtree of each row of ``outer`` (``[prefix]pos`` to ``[prefix]end``).

    Returns ``outer``'s columns plus ``keep`` columns of the inner element.
    Each subtree is cut into aligned blocks of positions and each inner
    element names the block of every size that it lies in, so containment is an
    equi-join: the work grows with the matches, not with the product of
    element counts of a page, however deep elements nest. Inner elements of
    pages without any outer row are dropped before they are expanded.
    """
    first, last = F.col(f"{prefix}pos") + 1, F.col(f"{prefix}end")
    filled = outer.filter(first <= last)
    pages = filled.groupBy(F.col("page_id").alias("_pid")).agg(F.max(last - first + 1).alias("_longest"))
    o = filled.withColumn("_b", F.explode(_blocks(first, last))).alias("o")
    i = inner.join(pages, F.col("page_id") == F.col("_pid")).select("page_id", *keep, F.explode(_levels(F.col("_longest"))).alias("_level"))
    i = i.withColumn("_block", F.call_function("shiftright", F.col("pos").cast("bigint"), F.col("_level"))).alias("i")
    cond = (F.col("o.page_id") == F.col("i.page_id")) & (F.col("o._b.level") == F.col("i._level")) & (F.col("o._b.block") == F.col("i._block"))
    return o.join(i, cond).select(*[F.col(f"o.{c}") for c in outer.columns], *[F.col(f"i.{k}") for k in keep])


def _within(outer: DataFrame, prefix: str, inner: DataFrame, keep: Sequence[str]) -> DataFrame:
    """As :func:`_descendants`, for an ``outer`` of at most one row per page: each inner element meets one range."""
    o, i = outer.alias("o"), inner.select("page_id", *keep).alias("i")
    inside = (F.col("i.pos") > F.col(f"o.{prefix}pos")) & (F.col("i.pos") <= F.col(f"o.{prefix}end"))
    return o.join(i, (F.col("o.page_id") == F.col("i.page_id")) & inside).select("o.*", *[F.col(f"i.{k}") for k in keep])


def _first_text(cond: Column, text: Column) -> Column:
    """Aggregate: the text of the lowest-``pos`` row satisfying ``cond`` (null if none)."""
    return F.min(F.when(cond, F.struct(F.col("pos"), text.alias("t"))))["t"]


def first_match(pages: DataFrame, elements: DataFrame, tag: str, cls: str | None = None,
                elem_id: str | None = None) -> DataFrame:
    """First element of ``tag`` with class token ``cls`` (or id) on every page.

    ``pages`` has one row per page_id.  Output: ``page_id, found, text``;
    pages without a match report ``found = false`` and a null text.
    """
    cond = _tag(tag)
    if cls is not None:
        cond = cond & has_class(cls)
    if elem_id is not None:
        cond = cond & (F.col("elem_id") == elem_id)
    firsts = first_per_page(elements.filter(cond), "m_", "text")
    return (
        pages.select("page_id")
        .join(firsts, "page_id", "left")
        .select(
            "page_id",
            F.col("m_pos").isNotNull().alias("found"),
            trimmed_text(F.col("m_text")).alias("text"),
        )
    )


def element_census(elements: DataFrame, tag: str) -> DataFrame:
    """Every element of ``tag``: its 0-based index, class list and the page's total."""
    w = Window.partitionBy("page_id").orderBy("pos")
    wp = Window.partitionBy("page_id")
    return elements.filter(_tag(tag)).select(
        "page_id",
        (F.row_number().over(w) - 1).cast("int").alias("idx"),
        F.col("classes"),
        F.count(F.lit(1)).over(wp).cast("int").alias("total"),
    )


def table_slice(elements: DataFrame, cls: str, skip_rows: int, n_cells: int) -> DataFrame:
    """Rows of the first table of class ``cls``: skip ``skip_rows`` tr, drop rows without td.

    Output: ``page_id, row_pos`` (1-based among kept rows) and ``cell_1 ..
    cell_n``: the trimmed text of the first ``n_cells`` td of each row, null
    when the row is shorter.
    """
    return rows_of_tables(first_tables(elements, cls), elements, skip_rows, n_cells)


def first_tables(elements: DataFrame, cls: str) -> DataFrame:
    """``page_id, t_pos, t_end`` of each page's first table of class ``cls``."""
    return first_per_page(elements.filter(_tag("table") & has_class(cls)), "t_")


def rows_of_tables(first: DataFrame, elements: DataFrame, skip_rows: int, n_cells: int) -> DataFrame:
    """The rows of :func:`table_slice` for tables already found."""
    trs = _within(first, "t_", elements.filter(_tag("tr")), ["pos", "end"])
    trs = trs.select("page_id", F.col("pos").alias("r_pos"), F.col("end").alias("r_end"))
    w_tr = Window.partitionBy("page_id").orderBy("r_pos")
    kept = trs.withColumn("_tr_idx", F.row_number().over(w_tr)).filter(F.col("_tr_idx") > skip_rows)
    tds = _descendants(kept, "r_", elements.filter(_tag("td")), ["pos", "text"])
    w_td = Window.partitionBy("page_id", "r_pos").orderBy("pos")
    tds = tds.withColumn("_td_idx", F.row_number().over(w_td)).filter(F.col("_td_idx") <= n_cells)
    cells = tds.groupBy("page_id", "r_pos").agg(
        *[
            F.max(F.when(F.col("_td_idx") == k, trimmed_text(F.col("text")))).alias(f"cell_{k}")
            for k in range(1, n_cells + 1)
        ]
    )
    w_row = Window.partitionBy("page_id").orderBy("r_pos")
    return cells.select(
        "page_id",
        F.row_number().over(w_row).cast("int").alias("row_pos"),
        *[f"cell_{k}" for k in range(1, n_cells + 1)],
    )


def _container_table(elements: DataFrame, container_cls: str) -> DataFrame:
    """First table inside the first div whose class tokens include ``container_cls``."""
    box = first_per_page(elements.filter(_tag("div") & has_class(container_cls)), "b_")
    tables = _within(box, "b_", elements.filter(_tag("table")), ["pos", "end"])
    return first_per_page(tables.select("page_id", "pos", "end"), "t_")


def table_with_header(elements: DataFrame, container_cls: str = "box") -> DataFrame:
    """Long form of a table whose first tr holds the column names in th cells.

    Output ``page_id, row, col, header, value``: one row per td of each later
    tr whose 0-based column is below the header count; ``row`` counts every
    later tr, with or without td.
    """
    table = _container_table(elements, container_cls)
    trs = _within(table, "t_", elements.filter(_tag("tr")), ["pos", "end"])
    trs = trs.select("page_id", F.col("pos").alias("r_pos"), F.col("end").alias("r_end"))
    w_tr = Window.partitionBy("page_id").orderBy("r_pos")
    trs = trs.withColumn("_tr_idx", F.row_number().over(w_tr) - 1)
    head_row = trs.filter(F.col("_tr_idx") == 0)
    data_rows = trs.filter(F.col("_tr_idx") > 0)

    ths = _within(head_row, "r_", elements.filter(_tag("th")), ["pos", "strings"])
    w_th = Window.partitionBy("page_id").orderBy("pos")
    headers = ths.select(
        "page_id",
        (F.row_number().over(w_th) - 1).cast("int").alias("col"),
        stripped_text(F.col("strings")).alias("header"),
    )
    tds = _descendants(data_rows, "r_", elements.filter(_tag("td")), ["pos", "strings"])
    w_td = Window.partitionBy("page_id", "r_pos").orderBy("pos")
    cells = tds.select(
        "page_id",
        (F.col("_tr_idx") - 1).cast("int").alias("row"),
        (F.row_number().over(w_td) - 1).cast("int").alias("col"),
        stripped_text(F.col("strings")).alias("value"),
    )
    return cells.join(headers, ["page_id", "col"], "inner").select("page_id", "row", "col", "header", "value")


#: Wider spans act like this one; all are cut at the header's width.
MAX_SPAN = 1 << 31


def table_ragged(elements: DataFrame, container_cls: str = "box", colspan: bool = False) -> DataFrame:
    """A table whose body rows are cut or padded to the header width.

    Headers are every th of the table in document order.  Rows are the tr of
    the table's first tbody; their td and th cells in order; rows without
    cells are dropped.  Each kept row yields one output row per header
    position, the value null beyond the row's length.  With ``colspan`` a
    cell spanning k columns (a positive integer attribute) fills k positions.
    """
    table = _container_table(elements, container_cls)
    ths = _within(table, "t_", elements.filter(_tag("th")), ["pos", "strings"])
    w_th = Window.partitionBy("page_id").orderBy("pos")
    headers = ths.select(
        "page_id",
        (F.row_number().over(w_th) - 1).cast("int").alias("col"),
        stripped_text(F.col("strings")).alias("header"),
    )
    width = headers.groupBy("page_id").agg(F.count(F.lit(1)).cast("int").alias("_width"))

    tbody = _within(table, "t_", elements.filter(_tag("tbody")), ["pos", "end"])
    tbody = first_per_page(tbody.select("page_id", "pos", "end"), "g_")
    trs = _within(tbody, "g_", elements.filter(_tag("tr")), ["pos", "end"])
    trs = trs.select("page_id", F.col("pos").alias("r_pos"), F.col("end").alias("r_end"))
    cells = _descendants(
        trs, "r_", elements.filter(_tag("td") | _tag("th")), ["pos", "strings", "attrs"]
    )
    if colspan:
        given = F.col("attrs")["colspan"]
        span = F.when(given.rlike(r"^\s*\+?[0-9]+\s*$"), F.least(given.try_cast("decimal(38,0)"), F.lit(MAX_SPAN)).cast("bigint"))
        span = F.when(span.isNotNull() & (span > 0), span).otherwise(F.lit(1))
    else:
        span = F.lit(1)
    w_cell = Window.partitionBy("page_id", "r_pos").orderBy("pos").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cells = cells.select(
        "page_id",
        "r_pos",
        "pos",
        stripped_text(F.col("strings")).alias("value"),
        span.alias("_span"),
    ).withColumn("_start", F.coalesce(F.sum("_span").over(w_cell), F.lit(0)))
    # Rows (with at least one cell) numbered among kept rows.
    rows = cells.select("page_id", "r_pos").distinct()
    w_row = Window.partitionBy("page_id").orderBy("r_pos")
    rows = rows.withColumn("row", (F.row_number().over(w_row) - 1).cast("int"))
    # Expand each cell over the columns it covers, never past the header width.
    placed = cells.join(width, "page_id").filter(F.col("_start") < F.col("_width"))
    placed = placed.select(
        "page_id",
        "r_pos",
        "value",
        F.explode(
            F.sequence(F.col("_start"), F.least(F.col("_start") + F.col("_span"), F.col("_width")) - 1).cast("array<int>")
        ).alias("col"),
    )
    grid = rows.join(headers, "page_id")
    return (
        grid.join(placed, ["page_id", "r_pos", "col"], "left")
        .select("page_id", "row", "col", "header", "value")
    )


def records(
    elements: DataFrame,
    container_id: str,
    row_cls: str,
    fields: Sequence[tuple[str, str]],
    default: str = "N/A",
) -> DataFrame:
    """One record per repeated row element inside the element with id ``container_id``.

    ``fields`` holds ``(name, class token)``; each field is the trimmed text
    of the row's first descendant with that token, else ``default``.
    """
    container = first_per_page(elements.filter(F.col("elem_id") == container_id), "c_")
    rows = _within(container, "c_", elements.filter(_tag("div") & has_class(row_cls)), ["pos", "end"])
    rows = rows.select("page_id", F.col("pos").alias("r_pos"), F.col("end").alias("r_end"))
    tokens = [tok for _, tok in fields]
    field_els = elements.filter(F.arrays_overlap(F.col("classes"), F.array(*[F.lit(t) for t in tokens])))
    pairs = _descendants(rows, "r_", field_els, ["pos", "classes", "text"])
    values = pairs.groupBy("page_id", "r_pos").agg(
        *[_first_text(has_class(tok), trimmed_text(F.col("text"))).alias(name) for name, tok in fields]
    )
    w = Window.partitionBy("page_id").orderBy("r_pos")
    return (
        rows.join(values, ["page_id", "r_pos"], "left")
        .select(
            "page_id",
            (F.row_number().over(w) - 1).cast("int").alias("idx"),
            *[F.coalesce(F.col(name), F.lit(default)).alias(name) for name, _ in fields],
        )
    )


def cards(
    elements: DataFrame,
    card_tag: str,
    card_cls: str,
    fields: Sequence[tuple[str, str, str]],
) -> DataFrame:
    """One row per card element; each field the first descendant ``(name, tag, class token)``.

    Field text is the stripped-and-joined text nodes.  ``error`` names the
    missing fields joined by ',' in field order (null when complete), so an
    incomplete card is reported instead of failing the job.
    """
    cards_df = elements.filter(_tag(card_tag) & has_class(card_cls)).select(
        "page_id", F.col("pos").alias("k_pos"), F.col("end").alias("k_end")
    )
    conds = [(_tag(tag) & has_class(tok)) for _, tag, tok in fields]
    any_cond = conds[0]
    for c in conds[1:]:
        any_cond = any_cond | c
    pairs = _descendants(cards_df, "k_", elements.filter(any_cond), ["pos", "tag", "classes", "strings"])
    values = pairs.groupBy("page_id", "k_pos").agg(
        *[
            _first_text(cond, stripped_text(F.col("strings"))).alias(name)
            for (name, _, _), cond in zip(fields, conds)
        ]
    )
    w = Window.partitionBy("page_id").orderBy("k_pos")
    joined = cards_df.join(values, ["page_id", "k_pos"], "left")
    missing = F.array_compact(
        F.array(*[F.when(F.col(name).isNull(), F.lit(name)) for name, _, _ in fields])
    )
    return joined.select(
        "page_id",
        (F.row_number().over(w) - 1).cast("int").alias("idx"),
        *[F.col(name) for name, _, _ in fields],
        F.when(F.size(missing) > 0, F.array_join(missing, ",")).alias("error"),
    )


def _first_box(elements: DataFrame, box_cls: str) -> DataFrame:
    return first_per_page(elements.filter(_tag("div") & has_class(box_cls)), "x_")


def text_fallback_values(items: DataFrame, elements: DataFrame) -> DataFrame:
    """Text of each item element with fallbacks: own text, link, image alt, nested span, 'N/A'.

    ``items`` carries ``page_id, pos, end, text``.  The branch order is fixed:
    an item with a link but empty link text gives the empty string even if
    it also holds an image.
    """
    inner = elements.filter(_tag("a") | _tag("img") | _tag("span"))
    kids = _descendants(
        items.select("page_id", F.col("pos").alias("s_pos"), F.col("end").alias("s_end")),
        "s_",
        inner,
        ["pos", "tag", "text", "attrs"],
    )
    firsts = kids.groupBy(F.col("page_id").alias("_pid"), "s_pos").agg(
        _first_text(_tag("a"), trimmed_text(F.col("text"))).alias("_a"),
        _first_text(_tag("img"), trimmed_text(F.coalesce(F.col("attrs")["alt"], F.lit("")))).alias("_img"),
        _first_text(_tag("span"), trimmed_text(F.col("text"))).alias("_span"),
        F.max(_tag("a")).alias("_has_a"),
        F.max(_tag("img")).alias("_has_img"),
        F.max(_tag("span")).alias("_has_span"),
    )
    own = trimmed_text(F.col("text"))
    value = (
        F.when(own != "", own)
        .when(F.coalesce(F.col("_has_a"), F.lit(False)), F.col("_a"))
        .when(F.coalesce(F.col("_has_img"), F.lit(False)), F.col("_img"))
        .when(F.coalesce(F.col("_has_span"), F.lit(False)), F.col("_span"))
        .otherwise(F.lit("N/A"))
    )
    return (
        items.join(firsts, (F.col("page_id") == F.col("_pid")) & (F.col("pos") == F.col("s_pos")), "left")
        .withColumn("value", value)
        .drop("_pid", "_a", "_img", "_span", "_has_a", "_has_img", "_has_span", "s_pos")
    )


def text_fallback(elements: DataFrame, box_cls: str = "info-table",
                  value_cls: str = "info-table__content") -> DataFrame:
    """Value elements of the first ``box_cls`` div with their fallback text."""
    box = _first_box(elements, box_cls)
    items = _within(box, "x_", elements.filter(_tag("span") & has_class(value_cls)), ["pos", "end", "text"])
    items = items.select("page_id", "pos", "end", "text")
    values = text_fallback_values(items, elements)
    w = Window.partitionBy("page_id").orderBy("pos")
    return values.select("page_id", (F.row_number().over(w) - 1).cast("int").alias("idx"), "value")


def key_values(elements: DataFrame, box_cls: str = "info-table",
               key_cls: str = "info-table__label", value_cls: str = "info-table__content") -> DataFrame:
    """Pair each value span with the label span just before it.

    Walking label and value spans in document order, a value is emitted when
    the item right before it is a label with non-empty text; emitting clears
    the label, a new label replaces an unpaired one, other values are
    dropped.  That rule is a ``lag`` over each page's items.
    """
    box = _first_box(elements, box_cls)
    spans = elements.filter(_tag("span") & (has_class(key_cls) | has_class(value_cls)))
    items = _within(box, "x_", spans, ["pos", "end", "text", "classes"])
    items = items.select(
        "page_id", "pos", "end", "text", has_class(key_cls).alias("is_key")
    )
    items = text_fallback_values(items, elements)
    w = Window.partitionBy("page_id").orderBy("pos")
    walked = items.select(
        "page_id",
        "pos",
        "is_key",
        "value",
        F.lag("is_key").over(w).alias("_prev_is_key"),
        F.lag("value").over(w).alias("_prev_value"),
    )
    pairs = walked.filter(
        ~F.col("is_key") & F.coalesce(F.col("_prev_is_key"), F.lit(False)) & (F.col("_prev_value") != "")
    )
    return pairs.select(
        "page_id",
        (F.row_number().over(w) - 1).cast("int").alias("pos"),
        F.col("_prev_value").alias("attribute"),
        "value",
    )


def definition_list(elements: DataFrame, main_term: str = "Main position:",
                    other_term: str = "Other position:") -> DataFrame:
    """Main and other entries of a definition list.

    One row per page with a dt whose whole text is ``main_term``.
    ``main_position`` is the text of the first dd after that dt in document
    order; ``other_positions`` joins, with ', ', the texts of all later
    sibling dd of the first dt reading ``other_term`` (null without that dt).
    """
    dts = elements.filter(_tag("dt"))
    dds = elements.filter(_tag("dd")).select("page_id", "pos", "parent", "text")
    main_dt = first_per_page(dts.filter(F.col("text") == main_term), "m_")
    other_dt = first_per_page(dts.filter(F.col("text") == other_term), "o_", "parent")

    m = main_dt.alias("m")
    d = dds.alias("d")
    after = m.join(d, (F.col("m.page_id") == F.col("d.page_id")) & (F.col("d.pos") > F.col("m.m_pos")), "left")
    main = after.groupBy(F.col("m.page_id").alias("page_id")).agg(
        F.min(F.when(F.col("d.pos").isNotNull(), F.struct(F.col("d.pos"), F.col("d.text").alias("t"))))["t"].alias(
            "main_position"
        )
    )
    o = other_dt.alias("o")
    d2 = dds.alias("d2")
    sib = o.join(
        d2,
        (F.col("o.page_id") == F.col("d2.page_id"))
        & (F.col("d2.parent") == F.col("o.o_parent"))
        & (F.col("d2.pos") > F.col("o.o_pos")),
        "left",
    )
    other = sib.groupBy(F.col("o.page_id").alias("page_id")).agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct(F.col("d2.pos"), F.col("d2.text").alias("t")))),
                lambda x: x["t"],
            ),
            ", ",
        ).alias("other_positions")
    )
    return main.join(other, "page_id", "left").select("page_id", "main_position", "other_positions")


def section_items(
    elements: DataFrame,
    section_cls: str = "character",
    paired: Sequence[str] = ("Strengths", "Weaknesses"),
    plain: Sequence[str] = ("Style of Play",),
    attr_cls: str = "attr",
    level_cls: str = "lvl",
) -> DataFrame:
    """Items of named sections: ``(attribute, level)`` pairs or plain text.

    Sections are divs of ``section_cls`` whose first h3 reads one of the
    names; each li inside is an item, numbered per section.
    """
    sections = elements.filter(_tag("div") & has_class(section_cls)).select(
        "page_id", F.col("pos").alias("s_pos"), F.col("end").alias("s_end")
    )
    heads = _descendants(sections, "s_", elements.filter(_tag("h3")), ["pos", "text"])
    titled = heads.groupBy("page_id", "s_pos", "s_end").agg(
        _first_text(F.lit(True), trimmed_text(F.col("text"))).alias("section")
    )
    titled = titled.filter(F.col("section").isin(*paired, *plain))
    lis = _descendants(titled, "s_", elements.filter(_tag("li")), ["pos", "end", "text"])
    lis = lis.select("page_id", "s_pos", "section", F.col("pos").alias("l_pos"),
                     F.col("end").alias("l_end"), F.col("text").alias("l_text"))
    parts = _descendants(
        lis.select("page_id", "l_pos", "l_end"),
        "l_",
        elements.filter(has_class(attr_cls) | has_class(level_cls)),
        ["pos", "classes", "text"],
    )
    picked = parts.groupBy("page_id", "l_pos").agg(
        _first_text(has_class(attr_cls), trimmed_text(F.col("text"))).alias("_attr"),
        _first_text(has_class(level_cls), trimmed_text(F.col("text"))).alias("_lvl"),
    )
    w = Window.partitionBy("page_id", "s_pos").orderBy("l_pos")
    is_plain = F.col("section").isin(*plain)
    return (
        lis.join(picked, ["page_id", "l_pos"], "left")
        .select(
            "page_id",
            "section",
            (F.row_number().over(w) - 1).cast("int").alias("idx"),
            F.when(is_plain, trimmed_text(F.col("l_text"))).otherwise(F.col("_attr")).alias("attribute"),
            F.when(is_plain, F.lit(None).cast("string")).otherwise(F.col("_lvl")).alias("level"),
            "l_pos",
        )
    )
