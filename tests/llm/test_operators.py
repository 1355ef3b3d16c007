"""Corpus operators against plain definitions of their results, on small made-up texts with odd rows."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamlens.llm import chat_format, decontaminate, jaccard_join, language_id, license_scan, quality_rules
from streamlens.llm import repeated_text, source_mix, token_edits, token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: ``hits`` clashes with the name of a new column.
SCHEMA = "doc_id bigint, text string, lang string, source string, hits int"


def made_up_texts(n=60, seed=3):
    """Random words with exact copies, near copies, shared passages, and odd texts."""
    rng = random.Random(seed)
    words = [w + e for w in ("alpha", "béta", "gamma", "delta", "pi", "rho", "Sigma", "tau") for e in ("", "s", "ly", ".", "est")]
    passage = " ".join(rng.choices(words, k=25))
    texts = [None, "", " \n\t", "one", "one two", "x" * 3000, "日本語 テキスト " * 20, passage]
    while len(texts) < n:
        text = " ".join(rng.choices(words, k=rng.randint(3, 150)))
        texts.append(text)
        if rng.random() < 0.3:
            texts.append(text)
        if rng.random() < 0.4:
            texts.append(text.replace(text.split()[1], "changed", 1))
        if rng.random() < 0.3:
            texts.append(f"{text[: len(text) // 2]}\n{passage} {text[len(text) // 2 :]}")
    return texts


@pytest.fixture(scope="module")
def rows():
    return [(i * 3, text, (None, "en", "fr")[i % 3], (None, "b", "a", "é")[i % 4], i) for i, text in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def test_decontamination_counts_hit_words(spark, docs, rows):
    passage = rows[7][1]
    items = [(1, passage), (2, "one two"), (2, "one two"), (3, None), (4, " ")]
    found = by_id(decontaminate.find_contamination(docs, spark.createDataFrame(items, "item_id int, text string"), block_chars=100))
    windows = {tuple(ws[i : i + 13]) for _, t in items for ws in [[w.decode() for w in decontaminate.words_of(t)]] for i in range(max(1, len(ws) - 12)) if ws}
    for doc_id, text, *_ in rows:
        words, hit = [w.decode() for w in decontaminate.words_of(text)], set()
        for window in windows:
            for i in range(len(words)):
                if tuple(words[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
        row = found[doc_id]
        assert (row.n_words, row.n_hit, row.contaminated) == (len(words), len(hit), bool(hit) and 20 * len(hit) >= len(words))
        for run in row.hits:
            assert [w.decode() for w in decontaminate.words_of(text[run.start : run.end])] == words[run.first_word : run.end_word]


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_are_those_of_all_pairs(docs, rows, width, percent):
    sets = {i: set(jaccard_join.shingle_set((t or "").encode(), width).tolist()) for i, t, *_ in rows}
    name = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and name[b] < name[a]:
                    name[a], changed = name[b], True
    found = by_id(jaccard_join.similar_documents(docs, width=width, percent=percent))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), name[i]) for i in sets}


@pytest.mark.parametrize("percent", [20, 50, 90])
def test_similar_sets_of_all_sizes_share_a_block(percent):
    blocks, values = jaccard_join.Blocks(percent), np.random.default_rng(percent).integers(0, 1 << 63, 2000).astype(np.uint64)
    for size in (1, 7, 46, 138, 300):
        larger = values[: 100 * size // percent]
        assert len(larger) == size or set(blocks.keys(np.sort(values[:size])).tolist()) & set(blocks.keys(np.sort(larger)).tolist())


def test_repeated_passages_keep_the_first_copy(docs, rows):
    first, found = {}, by_id(repeated_text.without_spans(repeated_text.repeated_spans(docs)))
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 49):
            if first.setdefault(data[i : i + 50], doc_id) < doc_id:
                gone[i : i + 50] = True
        assert bytes(found[doc_id].kept) == bytes(b for b, g in zip(data, gone, strict=True) if not g)
        assert sum(s.end - s.start for s in found[doc_id].removed) == gone.sum()


def test_mix_meets_its_targets(docs, rows):
    taken = source_mix.words_taken(docs, block_words=8).collect()
    sizes = {i: len(WORD.findall(t or "")) for i, t, *_ in rows}
    assert {r.doc_id: r["size"] for r in taken} == sizes
    assert all(r.taken <= 2 * r["size"] for r in taken)
    for source in {r.source for r in taken}:
        own = [r for r in taken if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 16
    targets = {r.source: r.target for r in taken}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    mixed = source_mix.mixed_documents(docs, block_words=8)
    assert mixed.columns == docs.columns
    words = {r.doc_id: r.n for r in mixed.groupBy("doc_id").agg(F.sum(F.size(F.expr(r"regexp_extract_all(text, '[^\\x20\\x09-\\x0D]+', 0)"))).alias("n")).collect()}
    assert words == {r.doc_id: r.taken for r in taken if r.taken}


def test_mixed_texts_have_no_gaps(docs, rows):
    texts = {i: text for i, text, *_ in rows}
    mixed = source_mix.mixed_documents(docs, block_words=8).select("doc_id", "text").collect()
    assert any(row.text != texts[row.doc_id] for row in mixed)
    assert all(row.text in texts[row.doc_id] for row in mixed)


def test_token_files_read_back_exactly(spark, docs, rows, tokenizer, tmp_path):
    from tokenizers import Tokenizer

    plain, at = Tokenizer.from_file(tokenizer), 0
    token_files.write_token_files(docs, str(tmp_path / "tokens"), tokenizer, block_ids=64, section_ids=500)
    found = by_id(token_files.read_token_documents(spark, str(tmp_path / "tokens")))
    for doc_id, text, *_ in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert (found[doc_id].start, found[doc_id].ids) == (at, ids)
        at += len(ids)


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 1000])
def test_packed_ids_unpack_in_part_and_whole(size):
    ids = np.random.default_rng(size).integers(0, 1 << 17, size).astype(np.uint32)
    data = token_files.pack_ids(ids, 64)
    assert (token_files.unpack_ids(data) == ids).all()
    assert (token_files.unpack_ids(data, size // 3, size // 2) == ids[size // 3 : size // 2]).all()


def test_token_counts_follow_edits():
    rng = random.Random(5)
    count = lambda text: sum(1 + len(word) // 3 for word in text.split())
    for _ in range(300):
        text = "".join(rng.choice("ab \n") for _ in range(rng.randint(0, 3000)))
        tree = token_edits.TokenTree(text, count)
        edits = [(a, min(len(text), a + rng.randint(0, 700)), rng.choice(["", "x", " y ", "z\n"])) for a in rng.choices(range(len(text) + 1), k=4)]
        for start, end, new in reversed(token_edits.separate(edits)):
            tree.edit(start, end, new)
            text = text[:start] + new + text[end:]
        assert (tree.text(), tree.tokens[1]) == (text, count(text))


def test_recount_handles_odd_rows(docs, rows, tokenizer):
    found = by_id(token_edits.recount(docs, token_edits.masks({"greek": "alpha|béta"}), tokenizer))
    again = by_id(token_edits.recount(docs.withColumn("text", F.regexp_replace("text", "alpha|béta", "[greek]")), lambda text: [], tokenizer))
    assert {i: r.n_tokens_edited for i, r in found.items()} == {i: r.n_tokens for i, r in again.items()}


def test_a_second_round_of_edits_encodes_only_what_it_touches(docs, tokenizer):
    first = token_edits.recount(docs.withColumn("n_edits", F.lit("clash")), token_edits.masks({"greek": "alpha|béta"}), tokenizer)
    second = token_edits.edit_segments(first, lambda text: [(0, 0, "new ")] if text else [], tokenizer)
    found = by_id(second.withColumn("now", token_edits.segments_text()))
    texts = {i: r.now for i, r in by_id(docs.withColumn("now", F.regexp_replace(F.coalesce("text", F.lit("")), "alpha|béta", "[greek]"))).items()}
    whole = by_id(token_edits.segment_table(second.withColumn("text", token_edits.segments_text()), tokenizer))
    assert {i: r.now for i, r in found.items()} == {i: text and "new " + text for i, text in texts.items()}
    assert {i: r.n_tokens_edited for i, r in found.items()} == {i: r.segments.tokens[1] for i, r in whole.items()}
    longest_word = max(len(word) for text in texts.values() for word in [*text.split(), ""])
    assert all(r.n_chars_encoded <= 2 * longest_word + 4 for r in found.values())


def test_chats_of_all_layouts_read_back(spark):
    said = "a </turn>\n<turn user>\nb <\\turn \\"  # made up to look like the template's own marks
    by_turn = spark.createDataFrame([(1, 1, "assistant", said), (1, 0, "user", None), (2, 0, None, "x")], "conv_id int, turn int, role string, text string")
    layouts = [
        by_turn,
        spark.createDataFrame([(1, [("user", None), ("assistant", said)])], "conv_id int, messages array<struct<role:string,content:string>>"),
        spark.createDataFrame([(1, [("human", None), ("gpt", said)])], "conv_id int, conversations array<struct<`from`:string,value:string>>"),
        spark.createDataFrame([(1, None, said, 5)], "conv_id int, prompt string, response string, other int"),
        spark.createDataFrame([(1, "", None, said)], "conv_id int, instruction string, input string, output string"),
    ]
    for table in layouts:
        chats = chat_format.format_chats(chat_format.canonical_turns(table)).where("conv_id = 1")
        row = chats.select(chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.read_loss_texts(F.col("formatted"), F.col("loss_spans")).alias("loss")).first()
        assert [tuple(t) for t in row.turns] == [("user", ""), ("assistant", said)]
        assert row.loss == [said]
    with pytest.raises(ValueError, match="no chat layout"):
        chat_format.canonical_turns(by_turn.drop("role"))


def test_quality_measures_and_certified_cutoffs(spark, docs, rows):
    judged = by_id(quality_rules.apply_quality_rules(docs, spark.createDataFrame([], "doc_id bigint, quality int")))
    for doc_id, text, *_ in rows:
        words, windows = WORD.findall(text or ""), {}
        for i in range(len(words) - 4):
            windows.setdefault(tuple(words[i : i + 5]), []).append(i)
        repeated = {i + k for starts in windows.values() if len(starts) > 1 for i in starts for k in range(5)}
        row = judged[doc_id]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.kept == (not row.base_failed)  # without labels nothing else is rejected
    score, good, bad = np.arange(100), np.where(np.arange(100) < 50, 40, 0), np.where(np.arange(100) >= 60, 5, 0)
    cutoff = quality_rules.certified_cutoff(score, good, bad, 0.05, 0.01)
    assert 49 <= cutoff < 60
    assert quality_rules.certified_cutoff(score, good // 40, bad, 0.05, 0.01) is None  # too few labels to be sure


def test_licenses_are_found_despite_small_changes():
    index = license_scan.LicenseIndex(license_scan.TEMPLATES, 0.8)
    for name, texts in license_scan.TEMPLATES.items():
        for text in texts:
            found = index.find(f"é some words before. {text.upper()} and after".encode())
            assert name in {f["license"] for f in found}
            assert found[0]["start"] == 21
    assert index.find(b"the license of words is not a licence") == [] == index.find(b"")


def test_short_notices_are_found_at_the_stated_coverage():
    index = license_scan.LicenseIndex({"MIT": ["Released under the MIT License."]}, 0.8)
    for text in ("Released under an MIT License", "under the MIT License", "Released, as is all, under our MIT and only License"):
        assert [f["coverage"] for f in index.find(f"Words before. {text}, and after".encode())] == [0.8]
    assert index.find(b"Released by the MIT press") == []


@pytest.mark.parametrize(
    ("text", "name"),
    [
        ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
        ("under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License", "GPL-2.0"),
        ("Licensed under the GNU Lesser General Public License, version 2.1", "LGPL-2.1"),
        ("licensed under the GNU Affero General Public License, version 3", "AGPL-3.0"),
        ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
        ("Licensed under CC BY-NC-SA 3.0.", "CC-BY-NC-SA-3.0"),
        ("This is subject to the terms of the Mozilla Public License, v. 2.0", "MPL-2.0"),
        ("Released under the BSD 2-Clause License", "BSD-2-Clause"),
        ("Released under the GPLv3", "GPL-3.0"),
        ("// SPDX-License-Identifier: ISC", "ISC"),
    ],
)
def test_licenses_are_told_apart(text, name):
    assert [f["license"] for f in license_scan.LicenseIndex(license_scan.TEMPLATES, 0.8).find(text.encode())] == [name]


def test_whole_license_texts_are_one_match():
    index = license_scan.LicenseIndex(license_scan.TEMPLATES, 0.8)
    for name, texts in license_scan.TEMPLATES.items():
        if len(texts[-1]) > 500:
            words = texts[-1].split()
            longer = " ".join([*words[: len(words) // 3], "some", "words", "more", *words[len(words) // 3 :]])
            assert [[f["license"] for f in index.find(text.encode())] for text in (texts[-1], longer)] == [[name]] * 2


def test_languages_of_held_out_pages(spark):
    rng = random.Random(9)
    vocabulary = {"en": "the of and house water street".split(), "fr": "le de et maison eau rue où".split()}
    text = lambda lang, n: " ".join(rng.choices(vocabulary[lang], k=n))
    labelled = spark.createDataFrame([(lang, text(lang, 50)) for lang in ("en", "fr") for _ in range(30)] + [(None, "x"), ("en", None)], "lang string, text string")
    pages = [(i, f"http://www.site{lang}.org/{i}", f"<html lang='{lang}'><p>{text(lang, 12)}</p></html>") for i in range(40) for lang in [("en", "fr")[i % 2]]]
    pages += [(100, "http://www.sitefr.org/x", None), (101, None, "<html lang=fr></html>"), (102, None, None)]
    found = {r.page_id: r for r in language_id.identify_languages(spark.createDataFrame(pages, "page_id int, url string, html string"), labelled).collect()}
    assert len(found) == len(pages)
    assert all(found[i].language == ("en", "fr")[i % 2] for i in range(40))
    assert found[100].language == found[101].language == "fr"


def test_rare_languages_are_learnt(spark):
    rng = random.Random(4)
    vocabulary = {"en": "the of and house water street".split(), "fr": "le de et maison eau rue où".split()}
    text = lambda lang: " ".join(rng.choices(vocabulary[lang], k=60))
    labelled = spark.createDataFrame([(lang, text(lang)) for lang, n in (("en", 1500), ("fr", 8)) for _ in range(n)], "lang string, text string")
    pages = spark.createDataFrame([(i, None, text(lang)) for i, lang in enumerate(["en", "fr"] * 10)], "page_id int, url string, html string")
    found = {r.page_id: r.text_language for r in language_id.identify_languages(pages, labelled, training_docs=100).collect()}
    assert found == dict(enumerate(["en", "fr"] * 10))


def test_empty_tables_give_empty_results(spark, tokenizer, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    token_files.write_token_files(empty, str(tmp_path / "none"), tokenizer)
    results = [
        decontaminate.find_contamination(empty, spark.createDataFrame([], "item_id int, text string")),
        jaccard_join.similar_documents(empty),
        repeated_text.repeated_spans(empty),
        source_mix.words_taken(empty),
        source_mix.mixed_documents(empty),
        token_files.read_token_digests(spark, str(tmp_path / "none")),
        token_edits.recount(empty, token_edits.masks({}), tokenizer),
        license_scan.find_licenses(empty),
        quality_rules.apply_quality_rules(empty, spark.createDataFrame([], "doc_id bigint, quality int")),
    ]
    assert [frame.count() for frame in results] == [0] * len(results)


def test_fingerprint_ignores_field_order():
    assert chat_format.fingerprint(["b", "a"]) == chat_format.fingerprint(["a", "b"]) == hashlib.sha256(b"a\nb").hexdigest()[:16]
