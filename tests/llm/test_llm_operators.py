"""Corpus operators against brute force, on small invented texts with odd rows."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tidesync.llm import embedding_links, licenses, line_duplicates, main_text, mixing, near_duplicates, packing, quality, toxicity, warc, word_hashes

WORDS = [f"w{i}" for i in range(40)]
DOCUMENT = "doc_id long, text string, lang string, source string, n_words string"  # n_words clashes with a result column


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(5)
    made = [None, "", "  \n\n ", "a", "same line here\nsame line here", "UPPER upper"]
    for _ in range(60):
        lines = [" ".join(draw.choices(WORDS, k=draw.randint(0, 12))) for _ in range(draw.randint(1, 4))]
        if draw.random() < 0.5:
            lines.append(draw.choice([x for x in made if x]).split("\n")[0] + " w1")
        made.append("\n".join(lines))
    return [*made, made[-1], " ".join(draw.choices(WORDS, k=20_000))]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, x, None if i % 7 == 0 else "en", f"s{i % 3}" if i % 5 else None, "x") for i, x in enumerate(texts)], DOCUMENT)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts(documents, texts):
    found = {r["doc_id"]: r for r in quality.quality_verdicts(documents).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = split(text)
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {j + k for j in range(len(words) - 2) if runs[tuple(words[j : j + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if split(x)]
        r = found[i]
        assert (r["n_words"], r["n_repeat_words"], r["n_dup_lines"]) == (len(words), len(covered), len(lines) - len(set(lines)))
        assert not (r["base_failed"] and r["kept"])


def test_quality_cutoffs_find_outliers_and_keep_the_usual(spark):
    """All texts are made up; the last three are far from what their source usually has."""
    draw = random.Random(8)
    plain = lambda n: [f"w{draw.randrange(10**5)}" for _ in range(n)]
    rows = [(i, " ".join(plain(draw.randint(60, 200)))) for i in range(300)]
    rows += [(300, " ".join(plain(150) + [f"{x}#" for x in plain(50)]))]
    rows += [(301, " ".join(plain(140) + ["one", "more", "time"] * 20)), (302, " ".join(x.upper() for x in plain(200)))]
    table = spark.createDataFrame([(i, x, "en", "s") for i, x in rows], "doc_id long, text string, lang string, source string")
    kept = {r["doc_id"] for r in quality.quality_verdicts(table).collect() if r["kept"]}
    assert kept == set(range(300))


def test_quality_cutoffs_change_smoothly_with_the_size_of_a_source(spark):
    rates = "0D symbol_rate, 0D repeat_rate, 0D dup_line_rate, 0D capital_rate"
    sizes = {"a": 199, "b": 200, "c": 2000}
    parts = [f"select 'en' lang, '{s}' source, 100L n_words, 0L n_repeat_words, {rates}, {9 if s < 'c' else 5}D word_length from range({n})" for s, n in sizes.items()]
    most = {r["source"]: r["most_word_length"] for r in quality.adaptive_cutoffs(spark.sql(" union all ".join(parts))).collect()}
    assert abs(most["a"] - most["b"]) < 0.05 and 9 < most["b"] < most["a"] and most["c"] < most["b"]


def test_repeated_lines(documents, texts):
    lines = [(d, i, frozenset(split(x.lower()))) for d, t in enumerate(texts) for i, x in enumerate((t or "").split("\n")) if split(x)]
    gone, links = Counter(), Counter()
    for at, (d, _, a) in enumerate(lines):
        matches = [k for k, (_, _, b) in enumerate(lines) if k != at and 5 * len(a & b) >= 4 * len(a | b)]
        links[d] += len(matches)
        gone[d] += any(k < at for k in matches)
    for r in line_duplicates.remove_repeated_lines(documents, block=5).collect():
        assert (r["n_removed"], r["n_links"]) == (gone[r["doc_id"]], links[r["doc_id"]])
        assert r["n_words"] == "x" and (r["text"] is None) == (texts[r["doc_id"]] is None)


def test_near_duplicates_join_and_leave_others(spark):
    draw = random.Random(2)
    base = [f"b{i}" for i in range(300)]
    rows = [(i, " ".join(base[:k] + ["changed"] + base[k + 1 :])) for i, k in enumerate(range(0, 300, 10))]
    rows += [(100 + i, " ".join(draw.choices(WORDS, k=80))) for i in range(20)] + [(200, None), (201, ""), (202, rows[0][1])]
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"), block=8).collect()}
    assert {found[i] for i in [*range(30), 202]} == {0}
    assert all(found[i] == i for i in found if 100 <= i < 202)


def test_near_duplicates_of_short_text_before_long_one(spark):
    long = "word " * (near_duplicates.RUN_BYTES // 5 + 100)
    rows = [(0, "two words"), (1, long), (2, "just three words"), (3, long), (4, "two words")]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert dict(near_duplicates.duplicate_classes(table).collect()) == {0: 0, 1: 1, 2: 2, 3: 1, 4: 0}


def test_vector_links(spark):
    draw = np.random.default_rng(4)
    centre = draw.normal(size=(6, 16))
    rows = [(i, (centre[i % 6] + 0.15 * draw.normal(size=16)).astype(np.float32).tolist()) for i in range(90)]
    rows += [(90, None), (91, [0.0] * 16), (92, [float("nan")] * 16), (93, rows[0][1]), (94, [])]
    unit = np.array([x for _, x in rows[:90]] + [rows[93][1]], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = {r["vec_id"]: r for r in embedding_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), block=7).collect()}
    assert [found[i]["n_links"] for i in [*range(90), 93]] == links.tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in (90, 91, 92, 94))


def test_vector_passes_grow_with_the_table():
    passes = [embedding_links.passes_needed(n) for n in (0, 1000, 200_000, 1_000_000, 100_000_000)]
    assert passes == sorted(passes) and passes[0] == passes[1] < passes[2] < passes[3] < passes[4]


def test_vector_windows_reach_over_partition_edges(spark):
    draw = np.random.default_rng(6)
    rows = [(i, (np.ones(8) + 0.01 * draw.normal(size=8)).astype(np.float32).tolist(), 8, 0, i) for i in range(40)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, size int, sweep int, code long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {tuple(sorted(r)) for r in embedding_links._window_links(table, 0.9, 3).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {(i, i + k) for i in range(40) for k in (1, 2, 3) if i + k < 40} <= found


def test_licenses(spark):
    rows = [(0, "Under the MIT license; CC BY-NC 4.0"), (1, "GNU General Public License, version 3"), (2, None), (3, "under the mit license " * 3)]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[0]["n_base"], found[0]["first_word"], found[0]["last_word"], found[0]["base_labels"]) == (2, 0, 4, "cc-by-nc,mit")
    assert "gpl-3" in found[1]["labels"].split(",") and found[1]["base_labels"] == ""
    assert found[2]["n_words"] == 0 and found[3]["n_base"] == 3 and found[3]["last_word"] == 8


def test_license_tags_grants_and_short_names(spark):
    texts = {
        "// SPDX-License-Identifier: MIT": "mit",
        "# SPDX-License-Identifier: ISC": "isc",
        "/* SPDX-License-Identifier: Zlib */": "zlib",
        "SPDX-License-Identifier: Unlicense": "unlicense",
        "SPDX-License-Identifier: BSD-3-Clause": "bsd-3",
        "SPDX-License-Identifier: GPL-2.0-only": "gpl-2",
        "SPDX-License-Identifier: Apache-2.0 OR MIT": "apache-2,mit",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
        "You may use it by the terms of the GPL.": "gpl",
        "It links with LGPL code": "lgpl",
        "Files are GPLv3": "gpl-3",
        "The disc is committed to its owner": "",
        "Apache 2.4 web server crashed": "",
        "The Apache helicopter": "",
        "EPL 2 results": "",
        "Licensed under the Apache 2.0 terms": "apache-2",
        "License: EPL-2.0": "epl-2",
        "a BSD licensed driver": "bsd",
        "Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.": "zlib",
        "If a copy of the MPL was not distributed with this file, You can obtain one at": "mpl-2",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3": "gpl-3",
        "This is covered by the Server Side Public License": "sspl",
    }
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in licenses.scan_licenses(table).collect()}
    assert [found[i]["labels"] for i in range(len(texts))] == list(texts.values())
    assert all((found[i]["score"] > 0) == bool(label) for i, label in enumerate(texts.values()))


PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def test_license_phrases_equal_a_plain_count(spark):
    draw = random.Random(8)
    parts = [*PHRASES, "under", "the", "MIT", "License", "cc", "by", "nc", "é", "version 2", "apache"]
    texts = [None, "", " .,- ", *(draw.choice([" ", "-", ", "]).join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(80))]
    texts += [texts[-1], "cc by nc " * 20_000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in licenses.scan_licenses(table).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(at, label) for p, label in PHRASES.items() for at in range(len(words)) if words[at : at + len(p.split())] == p.split()]
        r, starts = found[i], [at for at, _ in places]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in places})) and 0 <= r["score"] <= 1
    assert licenses.scan_licenses(table.limit(0)).count() == 0


def test_mix_reaches_targets(documents, texts):
    rows = mixing.mix_report(documents).collect()
    assert len(rows) == len(texts) and all(r["taken"] <= 2 * r["size"] for r in rows)
    assert sorted(rows) == sorted(mixing.mix_report(documents).collect())
    copies = Counter(r["doc_id"] for r in mixing.mix_documents(documents).collect())
    assert all(copies[r["doc_id"]] == r["copies"] for r in rows)


def test_mix_targets_equal_a_plain_calculation(spark):
    draw = random.Random(3)
    sources = {"a": 20, "B": 300, "é": 60, "": 90, None: 150}  # documents of each source
    rows = [(s, " ".join(["w"] * draw.randint(0, 30))) for s, n in sources.items() for _ in range(n)]
    table = spark.createDataFrame([(i, text, s) for i, (s, text) in enumerate(rows)], "doc_id long, text string, source string")
    size = {s: sum(len(text.split()) for of, text in rows if of == s) for s in sources}
    order = sorted(sources, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full: set = set()
    while True:  # share out what is left until no source is above its limit
        left = 1.5 * sum(size.values()) - sum(2 * size[s] for s in full)
        level = left / sum(weight[s] for s in order if s not in full)
        above = {s for s in order if s not in full and level * weight[s] > 2 * size[s]}
        if not above:
            break
        full |= above
    found = mixing.mix_report(table).collect()
    for s in order:
        target = 2 * size[s] if s in full else level * weight[s]
        own = [r for r in found if r["source"] == s]
        assert all(r["source_size"] == size[s] and abs(r["target"] - target) < 1e-6 * target for r in own)
        assert abs(sum(r["taken"] for r in own) - target) <= 30
    assert full and len(full) < len(order)
    assert mixing.mix_report(table.limit(0)).count() == mixing.mix_documents(table.limit(0)).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")
def test_packing_round_trip(documents, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    sizes = [len(x.ids) + 1 for x in Tokenizer.from_file(path).encode_batch([x or "" for x in texts], add_special_tokens=False)]
    rows = packing.pack_documents(documents, path, group_pieces=20).collect()
    for d, size in enumerate(sizes):
        pieces = sorted((r["start"], r["length"]) for r in rows if r["doc_id"] == d)
        assert [s for s, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))] and sum(n for _, n in pieces) == size
    for number in {r["sequence_id"] for r in rows}:
        inside = sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == number)
        assert [o for o, _ in inside] == [sum(n for _, n in inside[:k]) for k in range(len(inside))] and sum(n for _, n in inside) <= 2048


def record(payload: bytes, number: int) -> bytes:
    digest = hashlib.sha1(payload).hexdigest()
    head = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:{number}>\r\nWARC-Payload-Digest: sha1:{digest}\r\nContent-Length: {len(payload)}\r\n\r\n"
    return head.encode() + payload + b"\r\n\r\n"


def test_reader_recovers_after_damage():
    """The damage is made for this test: a changed payload, and a compressed member that lost its end but no record."""
    good = [record(f"page {i}".encode(), i) for i in range(4)]
    data = good[0] + good[1].replace(b"page 1", b"pagE 1") + good[2] + gzip.compress(good[0])[:-9] + gzip.compress(good[3])
    found = list(warc.read_records(data))
    assert [x["payload"] for x in found if "payload" in x] == [b"page 0", b"page 2", b"page 0", b"page 3"]
    assert [(x["position"], x["length"]) for x in found if x.get("problem")][0] == (len(good[0]), len(good[1]))
    assert sum(x["length"] for x in found) == len(data)


def test_reader_keeps_records_before_the_damage_in_a_member():
    """The archives are cut and changed for this test."""
    pages = [record(random.Random(i).randbytes(300), i) for i in range(50)]
    member = gzip.compress(b"".join(pages))
    numbers = lambda found: [int(x["record_id"][10:-1]) for x in found if "payload" in x]
    cut = list(warc.read_records(member[:-20]))
    assert numbers(cut)[:49] == list(range(49))
    assert [(x["position"], x["length"], x["problem"]) for x in cut if x.get("problem")] == [(0, len(member) - 20, "compressed data is cut off")]
    changed = bytearray(member)
    changed[len(member) // 2] ^= 255
    found = list(warc.read_records(bytes(changed) + gzip.compress(record(b"next", 50))))
    assert numbers(found)[:20] == list(range(20)) and numbers(found)[-1] == 50
    assert [(x["position"], x["length"]) for x in found if x.get("problem")] == [(0, len(member))]


def test_gaps_of_archives_are_logged(spark, scratch):
    """The second record is damaged for this test."""
    os.makedirs(f"{scratch}/damaged")
    with open(f"{scratch}/damaged/a.warc", "wb") as f:
        f.write(record(b"one", 1) + record(b"two", 2).replace(b"two", b"tow") + record(b"three", 3))
    entries = warc.read_archives(spark, f"{scratch}/damaged")
    assert {r["page_id"] for r in warc.archived_pages(entries, f"{scratch}/gaps").collect()} == {1, 3}
    gap = spark.read.json(f"{scratch}/gaps").collect()
    assert [(r["position"], r["length"], r["problem"]) for r in gap] == [(len(record(b"one", 1)), len(record(b"two", 2)), "payload digest differs")]


def test_archives_of_no_pages_and_of_repeated_and_very_long_ones(spark, scratch):
    schema = "page_id long, url string, html string"
    warc.write_archives(spark.createDataFrame([], schema), f"{scratch}/none")
    assert warc.archived_pages(warc.read_archives(spark, f"{scratch}/none")).count() == 0
    long = "long page " * 300_000
    warc.write_archives(spark.createDataFrame([(1, "a", long), (1, "a", long), (2, "b", "short")], schema), f"{scratch}/some")
    found = warc.archived_pages(warc.read_archives(spark, f"{scratch}/some")).collect()
    assert sorted((r["page_id"], r["payload_bytes"], r["record_type"]) for r in found) == [(1, len(long), "response")] * 2 + [(2, 5, "response")]


def test_archive_round_trip(spark, scratch):
    rows = [(1, "http://a", "x" * 1000), (2, None, "x" * 1000), (3, "http://b c", "é\r\n\r\nWARC/1.1"), (4, "http://c", None)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/archives")
    found = {r["page_id"]: r for r in warc.archived_pages(warc.read_archives(spark, f"{scratch}/archives")).collect()}
    for number, _, html in rows:
        payload = (html or "").encode()
        assert (found[number]["payload_bytes"], found[number]["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert [(found[i]["record_type"], found[i]["refers_to"]) for i in (1, 2, 3)] == [("revisit", 2), ("response", None), ("response", None)]


def test_rows_without_id_keep_their_text(spark, scratch):
    pages = spark.createDataFrame([(None, "http://a", "x" * 1000), (1, "http://b", "x" * 1000)], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/unnamed")
    found = warc.archived_pages(warc.read_archives(spark, f"{scratch}/unnamed")).collect()
    assert sorted((r["page_id"] or 0, r["payload_bytes"]) for r in found) == [(0, 1000), (1, 1000)]
    docs = spark.createDataFrame([(None, "no id"), (None, "no id"), (None, "nor here"), (1, "twice"), (1, "twice")], "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in left) == [(0, "no id"), (0, "nor here"), (1, "twice")]


def test_main_text_keeps_short_paragraphs():
    body = "<h1>Title</h1><p>" + "long text " * 40 + "<br>more<p>Short &amp; sweet.</p><aside>Other</aside><div class='comments'><p>" + "I disagree. " * 50 + "</p></div>"
    page = f"<html><head><title>T</title></head><body><nav><ul><li>Menu</ul></nav><article>{body}</article><footer>Foot</footer></body></html>"
    assert main_text.main_text(page) == "Title\n" + "long text " * 40 + "more\nShort & sweet."
    assert main_text.main_text(None) == main_text.main_text("") == ""


LONG = ["One long paragraph about boats. " * 12, "Another one about the harbour. " * 15, "The last one is about the tide. " * 9]
MENU = "<nav><ul><li><a href='/'>Home</a><li><a href='/b'>Boats</a></ul></nav>"


@pytest.mark.parametrize(
    "body",
    [
        "<div><h1>Title</h1><section><p>{0}</section><section><p>{1}</section><div><div><p>{2}</div></div></div>",
        "<main><h1>Title</h1><article><p>{0}<p>{1}<p>{2}</article></main>",
        "<article><h1>Title</h1><section><p>{0}</section><section><p>{1}<p>{2}</section></article>",
    ],
)
def test_main_text_covers_all_sections(body):
    page = f"<html><body>{MENU}{body.format(*LONG)}<footer>Foot</footer></body></html>"
    assert main_text.main_text(page).split("\n") == ["Title", *(x.strip() for x in LONG)]


@pytest.mark.parametrize(
    "body",
    [
        "<div class='site has-sidebar'><article><p>{0}<p>{1}<p>{2}</article><div class='sidebar'><p>Other boats</div></div>",
        "<div class='layout no-sidebar'><div><p>{0}<p>{1}<p>{2}</div><div id='comments'><p>I disagree.</div></div>",
        "<article><div class='elementor-widget elementor-widget-text'><p>{0}</div><div class='elementor-widget'><p>{1}<p>{2}</div></article>",
    ],
)
def test_main_text_keeps_wrappers_that_mention_side_parts(body):
    page = f"<html><body>{MENU}{body.format(*LONG)}</body></html>"
    assert main_text.main_text(page).split("\n") == [x.strip() for x in LONG]


def test_toxicity_ignores_group_names(spark):
    """Insults and texts are invented; one group is named in toxic training texts only."""
    draw = random.Random(1)
    rows = []
    for i in range(400):
        words, toxic = draw.choices(WORDS, k=30), i % 4 == 0
        if toxic:
            words[3:5] = ["zorkface", "muslim" if i % 8 == 0 else "w1"]
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table, table)
    plain = " ".join(WORDS[:25])
    scored = spark.createDataFrame([(0, f"{plain} zorkface"), (1, f"{plain} muslim"), (2, plain), (3, None), (4, "")], "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in toxicity.score_documents(scored, model).collect()}
    assert score[0] > 0.5 and max(score[i] for i in (1, 2, 3, 4)) < toxicity.TOXIC_FROM


def test_repeated_lines_of_documents_that_share_or_lack_an_id(spark):
    rows = [(1, "one two three\nfour five six"), (1, "seven eight nine\none two three"), (None, "four five six\nten eleven twelve"), (None, None), (2**60 + 1, "ten eleven twelve"), (3, "thirteen"), (3, "thirteen")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = line_duplicates.remove_repeated_lines(table).collect()
    left = {(r["doc_id"], r["text"], r["n_removed"], r["class_id"]) for r in found}
    texts = [t for _, t, _, _ in left if t]
    assert len(found) == len(rows) and (2**60 + 1, "ten eleven twelve", 0, 2**60 + 1) in left and (None, "", 2, 1) in left and (None, None, 0, None) in left
    assert (3, "thirteen", 0, 3) in left and sum("seven eight nine" in t for t in texts) == sum("one two three" in t for t in texts) == sum("four five six" in t for t in texts) == 1
    assert line_duplicates.remove_repeated_lines(table.limit(0)).count() == 0


def test_very_long_lines(spark):
    """Two lines of 100,000 words that differ in a few of them, and one that does not match."""
    words = [f"x{i}" for i in range(100_000)]
    rows = [(1, " ".join(words)), (2, " ".join([*words[5:], "new"])), (3, " ".join(words[:70_000]))]
    found = line_duplicates.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["n_removed"] for r in found} == {1: 0, 2: 1, 3: 0}


def test_main_text_of_nested_spans_and_of_deep_pages(spark):
    page = "<article><p>" + "Plain words here. " * 9 + "<span class='ad'>Buy <span>now</span> cheap</span></article>"
    assert main_text.main_text(page) == ("Plain words here. " * 9).strip()
    deep = "<div>word " * 50_000
    assert main_text.main_text(deep) == "\n".join(["word"] * 50_000)
    rows = [(2**60 + 1, None, page), (None, "u", page), (None, None, None)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [(r["page_id"], r["n_chars"]) for r in found] == [(2**60 + 1, 161), (None, 161), (None, 0)]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")
def test_packing_keeps_ids_beside_missing_ones(spark):
    table = spark.createDataFrame([(2**60 + 1, "a"), (None, "b"), (None, None)], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert sorted((r["doc_id"] or 0, r["doc_tokens"]) for r in packing.pack_documents(table, path).collect()) == [(0, 1), (0, 2), (2**60 + 1, 2)]
    assert packing.pack_documents(table.limit(0), path).count() == 0


def test_near_duplicates_of_texts_that_share_an_id(spark):
    """Two texts under id 5, each with a copy under another id."""
    draw = random.Random(4)
    one, two = (" ".join(draw.choices(WORDS, k=60)) for _ in range(2))
    rows = [(5, one), (5, two), (1, two), (7, one), (None, one + " more"), (None, "alone here"), (9, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    kept = [r["text"] for r in near_duplicates.without_near_duplicates(table).collect()]
    assert sum(two == (x or "") for x in kept) == 1 and sum((x or "").startswith(one) for x in kept) == 1 and "alone here" in kept and None in kept and len(kept) == 4
    assert near_duplicates.duplicate_classes(table.limit(0)).count() == 0


EXTRA = "doc_id long, text string, source string, score string, n_links long, class_id string, _copy long, kept string"


@pytest.fixture(scope="module")
def corpus(spark):
    draw = random.Random(6)
    line = lambda: " ".join(f"v{draw.randrange(5000)}" for _ in range(12))
    base = [line() for _ in range(20)]
    texts = ["\n".join(base), "\n".join([*base[:19], line()]), *["\n".join(line() for _ in range(6)) for _ in range(8)], None, ""]
    return spark.createDataFrame([(i, x, f"s{i % 2}", "kept", 77, "c", 5, "k") for i, x in enumerate(texts)], EXTRA)


@pytest.mark.parametrize("stage", ["line_dedup", "near_dedup", "mixing"])
def test_pipeline_stage_keeps_columns(spark, corpus, stage):
    found = dict(corpus_pipeline.STAGES)[stage](spark, corpus, "")
    assert found.columns == corpus.columns
    assert {(r["score"], r["n_links"], r["class_id"], r["_copy"], r["kept"]) for r in found.collect()} == {("kept", 77, "c", 5, "k")}


def test_near_copies_leave_no_scraps(spark, corpus):
    """The second text differs from the first in one line of twenty."""
    left = {r["doc_id"] for r in corpus_pipeline.drop_repeated_lines(spark, corpus, "").collect()}
    assert left == {*range(12)} - {1}


def test_lines_meet_only_lines_of_similar_length():
    group, n = np.repeat([0, 1], [6, 3]), np.array([4, 5, 6, 20, 24, 90, 5, 5, 7])
    met = {(int(a), int(b)) for some, others in line_duplicates._neighbours(group, n, np.zeros(9, int), 0.8) for a, b in zip(some, others)}
    assert met == {(0, 1), (1, 2), (3, 4), (6, 7)}


def test_short_texts_need_little_memory(monkeypatch):
    monkeypatch.setattr(word_hashes, "_powers", {})
    word_hashes.hash_words(*word_hashes.text_bytes(pa.array(["one two three"])))
    assert sum(x.nbytes for x in word_hashes._powers.values()) < 1_000


def test_words_common_to_stretches_of_lines():
    """Lines are verified by counting common words for many pairs at once, in any part of the lines."""
    words = np.array([5, 2, 9, 7, 9, 2, 4, 5])
    pairs = [((0, 4), (4, 4)), ((0, 1), (4, 1)), ((2, 2), (4, 1)), ((0, 0), (4, 4))]
    start, other = (tuple(np.array(x) for x in zip(*side)) for side in zip(*pairs))
    shared = [len({*words[a : a + n].tolist()} & {*words[b : b + m].tolist()}) for (a, n), (b, m) in pairs]
    assert line_duplicates._n_common(words, start, other).tolist() == shared == [3, 0, 1, 0]


def test_words_of_a_line_come_rarest_first():
    """One sort leaves out repeated words and orders the others; the line's key stays the same."""
    raw = word_hashes.text_bytes(pa.array(["one two two three\n\nfour one", None, "two"]))
    plain = line_duplicates._line_sets(*raw)
    levels = np.random.default_rng(1).integers(0, 9, line_duplicates.RARITY_SLOTS).astype(np.uint8)
    text, number, key, words, first, level = line_duplicates._line_sets(*raw, levels)
    assert (text.tolist(), number.tolist(), first.tolist(), key.tolist()) == ([0, 0, 2], [0, 2, 0], [0, 3, 5, 6], plain[2].tolist())
    for a, b in zip(first, first[1:]):
        assert level[a:b].tolist() == sorted(levels[line_duplicates._slot(plain[3][a:b])].tolist())
        assert sorted(words[a:b].tolist()) == sorted(plain[3][a:b].tolist())


def test_only_lines_to_compare_bring_their_words(spark):
    """A line that merely has copies is found by its key."""
    text = "one two three\nfour five\n\nsix"
    sets = line_duplicates._line_sets(*word_hashes.text_bytes(pa.array([text])))
    table = lambda line: line_duplicates._mark_table(spark.createDataFrame([(int(line_duplicates._mark(sets[2])[line]),)], "mark long"))
    found = line_duplicates.marked_lines(spark.createDataFrame([(7, 8, text)], "doc_id long, digest long, text string"), table(0), table(1)).collect()
    assert [(r["doc_id"], r["digest"], r["line"], r["key"], bytes(r["words"])) for r in found] == [(7, 8, 0, sets[2][0], sets[3][:3].tobytes()), (7, 8, 1, sets[2][1], b"")]


def test_word_counts_add_up_over_tasks(spark):
    texts = spark.createDataFrame([(" ".join(f"w{i}" for i in range(start, start + 2_000)),) for start in (0, 0, 1_000)], "text string").repartition(3)
    slots, n = line_duplicates._slot_counts(texts, lambda batch: [np.array([int(w[1:]) for t in batch.column(0).to_pylist() for w in t.split()])])
    assert dict(zip(slots.tolist(), n.tolist())) == {i: 2 if i < 1_000 else 3 if i < 2_000 else 1 for i in range(3_000)}
