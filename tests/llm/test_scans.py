"""Scans of texts for secrets, personal data, licences and benchmark passages; all values are made up for the tests."""

from __future__ import annotations

import textwrap

from quarry.llm.decontamination import found_items
from quarry.llm.licences import NOTICES, find_licences
from quarry.llm.personal_data import find_personal_data, luhn, pattern_spans
from quarry.llm.secrets import codes, find_secrets, identifier_pairs, known_spans

SCHEMA = "doc_id bigint, text string"
PROSE = "ordinary words about rivers and mountains with a long_descriptive_identifier_name in between"


def test_known_secret_forms():
    text = 'PassWord: "abc" token=abcdefgh AKIA' + "Q" * 12 + " " + "0f" * 16
    assert known_spans(text) == [(16, 0, 30), (31, 1, 47), (48, 2, 80)]
    assert known_spans("secret: secret: abcdefgh") == []


def test_random_strings_are_secrets_and_identifiers_are_not(spark):
    random = "q7Zx9Kp2Vw8Rt4Ym1Lb6Nc3Hd5"
    syllables = ["ra", "men", "to", "li", "ver", "son", "ta", "ner", "ing", "pre", "dor", "cal"]
    words = [a + b + c for a in syllables for b in syllables for c in syllables]
    prose = [" ".join(words[i::40]) for i in range(40)] * 2
    docs = spark.createDataFrame([(1, PROSE), (2, f"see {random} there"), (3, "-" * 40)] + list(enumerate(prose, 4)), SCHEMA)
    found = {r.doc_id: r.spans for r in find_secrets(docs).collect()}
    assert found[2] == f"random:4:{4 + len(random)}"
    assert found[1] == found[3] == found[4] == ""


def test_identifiers_after_many_other_texts_are_learnt(spark):
    rows = [(i, "ordinary words about mountains") for i in range(5000)] + [(i, "zqxjkv_wvqzxj_kqxzvj_jxqkzw") for i in (5000, 5001)]
    counts = identifier_pairs(spark.createDataFrame(rows, SCHEMA).coalesce(1))
    assert counts[codes("z")[0], codes("q")[0]] > 0


def test_personal_data_patterns():
    text = "a@b.c_d@e.f 1.2.3.4.5 256.1.1.1 is 4111 1111 1111 1111 +1 (555) 010-9999 @x"
    assert pattern_spans(text) == [(0, 0, 5), (0, 5, 11), (1, 12, 19), (2, 35, 54), (3, 55, 72)]
    assert luhn("4111111111111111") and not luhn("4111111111111112")


def test_terms_that_reveal_a_value_are_reported(spark):
    rows = [(i, f"Write to Quixobert at quix@example.org today number {'abcdefg'[i]}") for i in range(4)]
    rows += [(i, "They write today about the number of letters") for i in range(4, 20)] + [(20, None)]
    found = {r.doc_id: r.spans for r in find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[0] == "email:22:38,term:9:18"
    assert found[5] == found[20] == ""


def test_terms_in_brackets_are_counted(spark):
    rows = [(i, f"Write to (Quixobert) at quix@example.org, number {'abcdefg'[i]}") for i in range(4)]
    rows += [(i, "They write about the number of letters") for i in range(4, 20)]
    found = {r.doc_id: r.spans for r in find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[0] == "email:24:40,term:10:19"


def test_revealing_terms_are_replaced_in_all_texts(spark):
    rows = [(i, f"Write to Quixobert at quix@example.org today number {'abcdefg'[i]}") for i in range(4)]
    rows += [(i, "They write today about the number of letters") for i in range(4, 20)]
    rows += [(20, "Then (quixobert) left."), (None, "Quixobert!"), (21, None)]
    found = {r.doc_id: (r.spans, r.text) for r in find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[0] == ("email:22:38,term:9:18", "Write to [term] at [email] today number a")
    assert found[20] == ("term:6:15", "Then ([term]) left.") and found[None][1] == "[term]!" and found[21] == ("", None)


def test_licence_notices(spark):
    rows = [(1, "Some text.\nReleased under the MIT License."), (2, "Licensed under the Apache License, Version 2.0."), (3, None)]
    rows += [(i, PROSE) for i in range(4, 60)] + [(60, "He is a licensed driver of version two.")]
    found = sorted((r.doc_id, r.line, r.licence) for r in find_licences(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == [(1, 1, "mit"), (2, 0, "apache")]


def test_licence_headers_of_many_texts(spark):
    notices = [NOTICES["mit"][1], NOTICES["bsd"][1]]
    rows = [(i, f"{notices[i % 2]}\n{PROSE}") for i in range(60)]
    found = {(r.doc_id, r.licence) for r in find_licences(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(i, ("mit", "bsd")[i % 2]) for i in range(60)}


def test_wrapped_headers_of_all_families(spark):
    headers = [(family, notice) for family, notices in NOTICES.items() for notice in notices]
    rows = []
    for i, (_, notice) in enumerate(headers):
        comment = "\n".join(f" * {line}" for line in textwrap.wrap(notice, 60))
        rows.append((i, f"/*\n * Copyright of a made-up author\n *\n{comment}\n */\nint main"))
    rows += [(100 + i, f"{PROSE}\nThe terms of the License were under discussion, as free software can be used by any person. {PROSE}") for i in range(50)]
    found = sorted((r.doc_id, r.line, r.licence) for r in find_licences(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == [(i, 3, family) for i, (family, _) in enumerate(headers)]


def test_documents_without_licences(spark):
    for rows in ([], [(1, None), (2, ""), (None, "\n\n")]):
        assert find_licences(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_benchmark_items_with_other_values(spark):
    item = "if Anna has 12 apples and gives 5 apples to her friend Boris how many of the 12 apples are then left for her"
    changed = item.replace("Anna", "Clara").replace("12", "30").replace("Boris", "David")
    broken = changed.replace("the 30 apples", "the 31 apples")
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, None), (None, item)], "item_id bigint, text string")
    rows = [(1, f"before it {item} after"), (2, changed), (3, broken), (4, PROSE), (5, None), (6, ""), (None, item)]
    found = {r.doc_id: r.n_windows for r in found_items(spark.createDataFrame(rows, SCHEMA), benchmark).collect()}
    assert {1, 2} <= set(found) <= {1, 2, 3}
    assert found.get(3, 0) < found[2]
    assert found_items(spark.createDataFrame(rows, SCHEMA), benchmark.limit(0)).count() == 0


def test_benchmark_items_with_other_amounts_and_longer_names(spark):
    words = "a man pays for some bread and milk with $12 at the old shop then gets back change of -5 coins from them".split()
    amounts = " ".join(words)
    place = "how many trains leave from Boston each morning if one more goes out every half hour"
    benchmark = spark.createDataFrame([(1, amounts), (2, place)], "item_id bigint, text string")
    rows = [(1, amounts.replace("$12", "€30").replace("-5", "7")), (2, place.replace("Boston", "New York")), (3, PROSE), (4, f"Title Of A Text {place}")]
    found = {(r.doc_id, r.item_id) for r in found_items(spark.createDataFrame(rows, SCHEMA), benchmark).collect()}
    assert found == {(1, 1), (2, 2), (4, 2)}
