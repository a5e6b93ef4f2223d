"""Each operator against a brute-force version or a round trip, over small rows with odd ones among them."""

import os
import re
import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

import corpus_pipeline
from tests.helpers import assert_same, duck_rows, rows
from tests.llm.rows import ODD_TEXTS, documents, prose
from tributary.llm import (byte_bpe, exact_dedup, language, license_scan, neighbours, packing, quality, repeated_passages,
                           secret_scan, simhash)
from tributary.llm.components import connected_components

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_exact_duplicates_against_sql(spark, odd_dir):
    assert_same(rows(exact_dedup.duplicate_documents(spark, odd_dir)), duck_rows(exact_dedup.DUPLICATE_DOCUMENTS_SQL, odd_dir))


def test_index_keeps_earlier_documents_and_repeats_are_harmless(spark):
    table = "digests_of_test"
    exact_dedup.create_index(spark, table, 4)
    first = documents(spark, ["a b", "ab", None, ""])
    for _ in range(2):
        found = {r["doc_id"]: (r["keep_id"], r["kept"]) for r in exact_dedup.deduplicate(first, table, 4).collect()}
        assert found == {1: (1, True), 2: (1, False), 3: (3, True), 4: (3, False)}
    later = first.selectExpr("doc_id + 10 AS doc_id", "concat(text, '  ') AS text")
    assert {r["keep_id"] for r in exact_dedup.deduplicate(later, table, 4).collect()} == {1, 3}
    assert spark.table(table).count() == 2
    spark.sql(f"DROP TABLE {table}")


def test_bpe_matches_the_library_and_round_trips(spark):
    texts = [*ODD_TEXTS, prose(1, 30_000), "don't 12'34 <|endoftext|>  x" * 4000, "数字123、文。" * 20_000]
    coder = byte_bpe.encoding(VOCABULARY)
    out = byte_bpe.decode_documents(byte_bpe.encode_documents(documents(spark, texts), VOCABULARY), VOCABULARY).collect()
    for row in out:
        text = texts[row["doc_id"] - 1] or ""
        assert row["ids"] == np.array(coder.encode_ordinary(text), "<u4").tobytes() and row["content"] == text.encode()
        assert row["n_tokens"] == len(row["ids"]) // 4


def test_long_white_space_is_encoded(spark):
    for space in (" ", "\n", "\u3000\t"):
        run = space * (2_000_000 // len(space))
        texts = [f"{run}a b", f"a{run}b", f"a b{run}", run]
        encoded = byte_bpe.encode_documents(documents(spark, texts), VOCABULARY)
        for row in byte_bpe.decode_documents(encoded, VOCABULARY).collect():
            assert row["content"] == texts[row["doc_id"] - 1].encode()
        pieces = packing.token_pieces(documents(spark, texts), TOKENIZER).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
        assert {r["doc_id"]: r["n"] - 1 for r in pieces} == {r["doc_id"]: r["n_tokens"] for r in encoded.collect()}
    # Runs that the library takes itself have the same ids.
    coder = byte_bpe.encoding(VOCABULARY)
    for text in ("a" + " " * 100_000 + "b", "\n" * 100_000, "a" + "\n" * 100_000 + "b", " " * 65_536 + "'s", "\x1c" + "\t " * 40_000):
        assert byte_bpe.encode(text, coder).tolist() == coder.encode_ordinary(text)


def test_packing_places_every_token_once(spark):
    from tokenizers import Tokenizer

    texts = [*ODD_TEXTS, *(prose(k, 40 + 37 * k) for k in range(60))]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    pieces = packing.packed_documents(documents(spark, texts), TOKENIZER, 256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    total = 0
    for doc_id, text in enumerate(texts, 1):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        total += len(ids)
        at = 0
        for k, p in enumerate(sorted(by_doc[doc_id], key=lambda p: p["piece"])):
            assert (p["piece"], p["start"], p["ids_crc32"]) == (k, at, zlib.crc32(ids[at:at + p["length"]].tobytes()))
            assert k == 0 or p["length"] == 256
            at += p["length"]
        assert at == len(ids)
    for places in by_sequence.values():
        ends = [0, *(offset + length for offset, length in sorted(places))]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256
    assert len(by_sequence) <= 1.03 * total / 256 + 1


def test_secret_spans_and_ownership(spark):
    # Made-up credentials.
    live, shared = "Q7fk2LmP9xZt4RvB8nWc1YhD", "0123456789abcdef01234567"
    texts = [f'password = "{live}"', f"see {live} here", f"token:{shared}", f"token:{shared}", f"token:{shared} AKIA{'B7' * 9}", "secret: ab1 Token=abcdefg", *ODD_TEXTS]
    found = {r["doc_id"]: r["spans"] for r in secret_scan.scan_secrets(documents(spark, texts, list("abcdefghijklmn"))).collect()}
    assert [(s["kind"], s["start"], s["end"], s["live"]) for s in found[1]] == [("assign", 0, 36, True)]
    assert [(s["kind"], s["start"], s["end"]) for s in found[2]] == [("bare", 4, 28)]
    assert [(s["kind"], s["start"], s["live"]) for s in found[5]] == [("assign", 0, False), ("hex", 6, False), ("access", 31, True)]
    assert [(s["kind"], s["start"], s["end"]) for s in found[6]] == [("assign", 12, 25)]
    assert [(s["kind"], s["start"], s["end"]) for s in found[12]] == [("hex", 0, 5000)]
    assert len(found) == len(texts) and not any(found[k] for k in range(7, len(texts) + 1) if k != 12)
    clean = {r["doc_id"]: r for r in secret_scan.redact(documents(spark, texts, list("abcdefghijklmn"))).collect()}
    assert clean[2]["text"] == "see [secret] here" and clean[2]["n_chars"] == 17 and clean[3]["text"] == texts[2]
    assert clean[7]["text"] is None and len(clean) == len(texts)


def test_bare_secrets_whose_first_digit_comes_late(spark):
    # Made-up credentials.
    key, long_key = "QkfLmPxZtRvBnWcYhDsGaJeUoTiKqM7vXb2NzHr9", "QkfLmPxZtRvBnWcYhDsGaJeUoTiKqMwVXbENzHrFpCyAlSgOdI7uK2"
    texts = [f"aws_secret_access_key={key} x", f"see {long_key}", "a_long_name_without_any_Digit_in_it"]
    found = {r["doc_id"]: r["spans"] for r in secret_scan.scan_secrets(documents(spark, texts)).collect()}
    assert [(s["kind"], s["start"], s["end"]) for s in found[1]] == [("bare", 0, 22 + len(key))]
    assert [(s["kind"], s["start"], s["end"]) for s in found[2]] == [("bare", 4, 4 + len(long_key))] and not found[3]
    assert [r["text"] for r in secret_scan.redact(documents(spark, texts)).orderBy("doc_id").collect()] == ["[secret] x", "see [secret]", texts[2]]


def test_simhash_components_against_all_pairs(spark):
    base = prose(3, 400).split()
    texts = [*ODD_TEXTS, *(" ".join([*base[:k * 9], "Changed", *base[k * 9 + 1:]]) for k in range(40)), *(prose(k, 5) for k in range(100, 160))]

    def slow(text):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [slow(t) for t in texts]
    label = list(range(1, len(texts) + 1))
    for _ in texts:
        label = [min(label[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    out = {r["doc_id"]: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert [out[k + 1]["fingerprint"] % 2**64 for k in range(len(texts))] == prints
    assert [out[k + 1]["component_id"] for k in range(len(texts))] == label
    assert simhash.distinct_documents(documents(spark, texts)).count() == len(set(label))


def test_rows_without_an_id_are_filtered_and_redacted(spark):
    # Made-up credentials.
    texts = ["good text", "password = Q7fk2LmP9xZt", "see Q7fk2LmP9xZt4RvB8nWc1YhD", *["junk words"] * 30, *["fine prose"] * 30]
    docs = documents(spark, texts)
    labels = docs.selectExpr("doc_id", "int(text <> 'junk words') AS quality", "0 AS toxic")
    unnamed = docs.withColumn("doc_id", F.expr("if(doc_id IN (1, 10, 50), doc_id, NULL)"))
    assert sorted(r["text"] for r in secret_scan.redact(unnamed).limit(100).collect() if "secret" in r["text"]) == ["[secret]", "see [secret]"]
    both = docs.unionByName(docs.withColumn("doc_id", F.lit(None).cast("bigint")))
    kept = quality.good_documents(both, labels)
    assert kept.schema == both.schema and kept.where("text = 'junk words'").count() == 0 and kept.where("text = 'fine prose'").count() == 60


def test_pipeline_redacts_credentials_that_copies_spread(spark):
    # Made-up credentials.
    texts = [f"{word} password = Q7fk2LmP9xZt, see Q7fk2LmP9xZt4RvB8nWc1YhD" for word in ("one", "two", "three")]
    out = corpus_pipeline.redact_secrets(spark, documents(spark, texts, list("abc")), "").orderBy("doc_id").collect()
    assert [r["text"] for r in out] == [f"{word} [secret], see Q7fk2LmP9xZt4RvB8nWc1YhD" for word in ("one", "two", "three")]


def test_copies_are_dropped_by_row_whatever_their_ids(spark):
    first, second, third = prose(1), prose(2), prose(3)
    docs = documents(spark, [first, second, first, third, third, second])
    # 7 names two texts; of the first text a copy has no id, and all copies of the third lack one.
    docs = docs.withColumn("doc_id", F.expr("CASE doc_id WHEN 1 THEN 7 WHEN 2 THEN 7 WHEN 6 THEN 9 END"))
    for distinct in (exact_dedup.distinct_documents, simhash.distinct_documents):
        out = distinct(docs)
        assert out.columns == docs.columns
        assert sorted((r["text"], r["doc_id"]) for r in out.collect()) == sorted([(first, 7), (second, 7), (third, None)])


def test_stages_pass_all_columns_on_unchanged(spark, scratch):
    docs = documents(spark, [prose(k, 50) for k in range(20)] + [prose(0, 50), None, ""])
    docs.write.parquet(f"{scratch}/docs")
    labels = docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic")
    labels.write.parquet(f"{scratch}/labels.parquet")
    for source in (docs, spark.read.parquet(f"{scratch}/docs")):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, source, scratch)
            assert out.schema == docs.schema
            given = {tuple(r) for r in docs.collect()}
            assert len(given & {tuple(r) for r in out.collect()}) == out.count() >= 21


def test_components_of_a_long_path(spark):
    links = spark.range(300).selectExpr("id AS a", "id + 1 AS b").unionAll(spark.range(1).selectExpr("900L AS a", "901L AS b"))
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert len(found) == 303 and len({found[k] for k in range(301)}) == 1 and found[900] == found[901] != found[0]


def test_repeated_passages_against_brute_force(spark):
    passage, other = prose(5, 45), prose(6, 20)
    texts = [*ODD_TEXTS, f"{prose(7)} {passage} {prose(8)}", f"{prose(9)}\n{passage}\t{prose(10, 5)}", passage, passage, f"{other} {other} x", " ".join(other.split()[1:]), prose(7)]
    out = {r["doc_id"]: r for r in repeated_passages.remove_repeats(documents(spark, texts)).collect()}
    seen = set()
    for doc_id, text in enumerate(texts, 1):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(window)
        assert out[doc_id]["n_words"] == len(words)
        assert out[doc_id]["kept"] == " ".join(w for w, x in zip(words, gone, strict=True) if not x), doc_id


def test_licenses(spark):
    long_notice = next(text for name, text in license_scan.TEMPLATES if name == "ISC")
    texts = [f"{prose(1)} Released under the MIT license. é", long_notice.replace("any purpose", "any good purpose").replace(" ", "\n * "), *ODD_TEXTS, prose(2)]
    out = {r["doc_id"]: r["matches"] for r in license_scan.scan_licenses(documents(spark, texts)).collect()}
    start = len(prose(1)) + 1
    assert [tuple(m) for m in out[1]] == [("MIT", 1.0, start, start + 30)]
    assert [m["license"] for m in out[2]] == ["ISC"] and not any(out[k] for k in range(3, len(texts) + 1))


def test_sibling_licenses_are_told_apart():
    index = license_scan.TemplateIndex(license_scan.TEMPLATES)
    header = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
              "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    creative = "This work is licensed under a Creative Commons {} License."
    notices = {
        header.format("program", "General", "2"): ["GPL-2.0"], header.format("library", "General", "3"): ["GPL-3.0"],
        header.format("library", "Lesser General", "2.1"): ["LGPL-2.1"], header.format("library", "Library General", "2"): ["LGPL-2.0"],
        header.format("program", "Lesser General", "3"): ["LGPL-3.0"], header.format("program", "Affero General", "3"): ["AGPL-3.0"],
        header.format("program", "General", "9"): [], "This work is licensed under the GNU General Public License v2": ["GPL-2.0"],
        "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"], "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"], "Licensed under CC BY 3.0.": ["CC-BY-3.0"],
        creative.format("Attribution-Noncommercial-Share Alike 3.0 Unported"): ["CC-BY-NC-SA-3.0"],
        creative.format("Attribution-NoDerivatives 4.0 International"): ["CC-BY-ND-4.0"], creative.format("Attribution 4.0 International"): ["CC-BY-4.0"],
        "Released under the BSD License.": [], "Licensed under the MIT License.": ["MIT"],
    }
    assert {text: [m[0] for m in index.matches(f"{prose(1)}. {text} {prose(2)}")] for text in notices} == notices
    for name, text in license_scan.TEMPLATES:
        assert [m[:2] for m in index.matches(text)] == [(name, 1.0)], text


def test_license_after_many_short_words():
    index = license_scan.TemplateIndex(license_scan.TEMPLATES)
    for name, notice in license_scan.TEMPLATES:
        # The names are made up.
        for before in ("A title\nCopyright (c) 2011-2016 J. R. Doe and A. B. Poe\n", "a b c d e f g h i j k l m n o p q r s t u v w x y z " * 3):
            assert index.matches(before + notice) == [(name, 1.0, len(before), len(before) + len(notice.rstrip(".:/")))]


def test_quality_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    docs, rated = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    grades = quality.ratings(rated)
    model = quality.fit_on(docs, grades.where("doc_id % 3 > 0"))
    held = quality.grade_documents(docs, model).join(grades.where("doc_id % 3 = 0"), "doc_id").collect()
    right = sum(r["kept"] == (r["grade"] == quality.GOOD) for r in held)
    assert right >= 0.97 * len(held) > 0
    assert quality.grade_documents(documents(spark, ODD_TEXTS), model).count() == len(ODD_TEXTS)
    assert quality.good_documents(documents(spark, ODD_TEXTS), rated.limit(0)).count() == len(ODD_TEXTS)


def test_language_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    out = language.document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held = out.where("held_out").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in held) >= 0.97 * len(held) > 0


def test_language_spans(spark):
    texts = [("en", "the house and the river with three old trees"), ("el", "το σπίτι και το ποτάμι με τρία δέντρα"), ("de", "das haus und der fluss mit drei alten bäumen")] * 5
    known = spark.createDataFrame([(k, text, lang) for k, (lang, text) in enumerate(texts)], "doc_id bigint, text string, lang string")
    model = language.fit(known)
    mixed = f"{texts[0][1]}! {texts[1][1]}. 12 {texts[2][1]}"
    assert [lang for _, _, lang, _ in model.spans(mixed)] == ["en", "el", "de"]
    assert mixed[slice(*model.spans(mixed)[1][:2])] == texts[1][1]
    out = {r["doc_id"]: r["lang_pred"] for r in language.identify(documents(spark, [None, "", "123 !", "haus und fluss"]), model).collect()}
    assert out == {1: "und", 2: "und", 3: "und", 4: "de"}
    assert language.identify(documents(spark, ["a"]), language.fit(known.limit(0))).first()["lang_pred"] == "und"


def test_viterbi_against_all_paths():
    rng = np.random.default_rng(1)
    for _ in range(50):
        scores = rng.normal(size=(6, 3)) * 2
        value = lambda path: scores[np.arange(6), path].sum() - 1.5 * np.count_nonzero(np.diff(path))
        assert value(language.best_path(scores, 1.5)) == pytest.approx(max(value(np.array(np.unravel_index(k, (3,) * 6))) for k in range(3**6)))


def test_probing_substrings_finds_every_code_within_the_radius():
    rng = np.random.default_rng(5)
    codes = rng.integers(0, 1 << 16, (500, 3)).astype("<u2")
    codes[250:] = codes[:250] ^ (1 << rng.integers(0, 16, (250, 3))).astype("<u2")
    codes[-20:] = codes[0]
    for radius in (0, 2, 7, 20, 48):
        index = neighbours.SubstringIndex(codes, radius)
        for query in codes[::25]:
            apart = [sum((int(a) ^ int(b)).bit_count() for a, b in zip(query, code)) for code in codes]
            assert index.within_radius(query).tolist() == [k for k, n in enumerate(apart) if n <= radius]


def test_neighbours_recall(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    duckdb.sql(f"CREATE OR REPLACE VIEW embeddings AS FROM '{folder}/embeddings.parquet'")
    exact = {(q, v): s for q, _, v, s in duckdb.sql(neighbours.EXACT_NEIGHBOURS_SQL).fetchall()}
    found = neighbours.embedding_neighbours(spark, folder).collect()
    both = [r for r in found if (r["query_id"], r["vec_id"]) in exact]
    assert len(found) == len(exact) and len(both) >= 0.9 * len(exact)
    assert all(r["score"] == pytest.approx(exact[r["query_id"], r["vec_id"]], abs=1e-12) for r in both)


def test_neighbours_of_odd_vectors(spark):
    vectors = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 1.0]), (4, None), (5, [0.0, 0.0]), (6, [float("nan"), 1.0]), (7, [None, 1.0]), (8, []), (None, [1.0, 1.0])]
    table = spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>")
    out = neighbours.nearest(table, lambda vec_id: vec_id == 0, 5).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in out] == [(1, 1, 1.0), (2, 2, 1.0), (3, 3, 0.0)]
    assert neighbours.nearest(table.limit(0), lambda vec_id: vec_id == 0).count() == 0


def test_neighbours_are_of_the_same_length(spark):
    rng = np.random.default_rng(2)
    vectors = {k: rng.normal(size=3 if k % 5 == 0 else 8) for k in range(300)}
    table = spark.createDataFrame([(k, v.tolist()) for k, v in vectors.items()], "vec_id bigint, embedding array<double>")
    out = neighbours.nearest(table, lambda vec_id: vec_id % 15 < 2, 5).collect()
    cosine = lambda a, b: a @ b / np.sqrt(a @ a * (b @ b))
    asked = [q for q in vectors if q % 15 < 2]
    exact = {(q, c) for q in asked for c in sorted((c for c in vectors if c != q and len(vectors[c]) == len(vectors[q])), key=lambda c: -cosine(vectors[q], vectors[c]))[:5]}
    assert len(out) == len(exact) and len({(r["query_id"], r["vec_id"]) for r in out} & exact) >= 0.9 * len(exact)


def test_every_operator_takes_an_empty_table(spark):
    none = documents(spark, [])
    assert simhash.distinct_documents(none).count() == 0 and exact_dedup.distinct_documents(none).count() == 0
    for out in (packing.packed_documents(none, TOKENIZER), secret_scan.redact(none), repeated_passages.remove_repeats(none), license_scan.scan_licenses(none)):
        assert out.count() == 0
