"""Each corpus operator against a plain-Python statement of its result, on small odd rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from matchday.llm import decontamination, exact_dedup, jaccard_join, language_id, packing, phrase_order, pseudonyms, quality, queries, repeated_text, sharding, token_counts

SCHEMA = "doc_id long, text string, lang string, score string, items string"


def made_up_texts() -> list[str | None]:
    """Random words, copies, near copies, nulls, blanks, a long word and a long text, all invented."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 8))) for _ in range(300)]
    texts: list[str | None] = [None, None, "", " \n", "One.", "one.", "x" * 3000, "a a a " * 400, "<|endoftext|> b", "日本語 " * 30]
    for _ in range(30):
        own = [rng.choice(words) for _ in range(rng.randint(1, 250))]
        texts.append(" ".join(own))
        changed = list(own)
        changed[len(own) // 2] = "changed"
        texts += [" ".join(changed), "  ".join(own), texts[-1]]
    return texts + [" ".join(rng.choice(words) for _ in range(20_000))]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns that clash with the operators' own are null."""
    return spark.createDataFrame([(i, t, None, None, None) for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def token_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_shards_are_even_and_gapless(spark, docs, empty, texts, scratch_dir):
    rows = sharding.assign(docs, 5, f"{scratch_dir}/map").collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows)
    for shard in range(5):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.position for r in own) == list(range(len(own)))
    assert sharding.assign(empty, 5, f"{scratch_dir}/empty").collect() == []


def test_rebalancing_adds_a_version_and_moves_slots_only_if_it_helps(spark, scratch_dir):
    loads = [random.Random(1).randint(0, 1000) for _ in range(500)]
    first = sharding.first_map(loads, 4)
    assert sharding.rebalance(first, loads).shard_of == first.shard_of
    grown = sharding.rebalance(first, loads, 5)
    held = Counter()
    for slot, shard in enumerate(grown.shard_of):
        held[shard] += loads[slot]
        assert shard in (first.shard_of[slot], 4)
    assert max(held.values()) - min(held.values()) < 2 * max(loads)
    for m in (first, grown):
        sharding.save_map(spark, f"{scratch_dir}/map", m)
    assert sharding.load_map(spark, f"{scratch_dir}/map") == grown
    assert sharding.load_map(spark, f"{scratch_dir}/map", 1) == first


def test_token_counts_equal_the_library(docs, empty, texts):
    from tokenizers import Tokenizer

    path = token_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for r in token_counts.count_tokens(docs, path).collect():
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))
    assert token_counts.count_tokens(empty, path).collect() == []


def test_equal_texts_form_groups(docs, empty, texts):
    groups: dict[str, list[tuple[int, int]]] = {}
    for i, t in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    expected = {i: (min(g)[1], len(g)) for g in groups.values() for _, i in g}
    assert {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.group_equal_texts(docs).collect()} == expected
    assert exact_dedup.group_equal_texts(empty).collect() == []


def test_one_of_repeated_rows_stays(spark, scratch_dir):
    passage = " ".join(str(n) for n in range(200))
    rows = [(1, "one"), (2, "two"), (1, "one"), (3, "o ne"), (4, f"a {passage}"), (4, f"a {passage}"), (5, f"b {passage}"), (6, passage[::-1]), (6, passage[::-1])]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    assert sorted(r.doc_id for r in exact_dedup.group_equal_texts(docs).where("kept").collect()) == [2, 3, 4, 5, 6]
    assert sorted(r.doc_id for r in corpus_pipeline.distinct_texts(spark, docs, "").collect()) == [2, 3, 4, 5, 6]
    assert exact_dedup.group_equal_texts(docs.where("text = 'one'")).where("kept").count() == 1
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    lost = sorted((r.doc_id, r.n_removed) for r in queries.repeated_passages(spark, scratch_dir).collect())
    assert lost == [(1, 0), (2, 0), (3, 0), (4, len(passage) + 1), (5, len(passage) + 1), (6, 0)]


def test_chunk_identifiers_that_clash_are_told_apart(spark):
    rows = spark.createDataFrame([(1, 1, 1, "a", [7], [b"x"]), (2, 2, 1, "b", [7], [b"y"]), (3, 3, 1, "a", [7], [b"x"])], "doc_id int, row long, chars int, text_sha256 string, ids array<long>, digests array<binary>")
    recipe = {r.doc_id: r.recipe for r in exact_dedup.verified(rows).collect()}
    assert recipe[1] == recipe[3] != recipe[2]


def test_pseudonyms_keep_formats_and_links(spark):
    # all values are made up for this test
    rows = [
        (1, "card 4111 1111 1111 1111 or 4111-1111-1111-1111, not 4111111111111112"),
        (2, "ann@mail.example.com, 10.20.30.40, +1 (555) 010-9999 and 1999-12-31"),
        (3, "again ann@mail.example.com and 31.12.1999"), (4, "version 4.0. of 1999"), (5, None), (6, ""),
    ]
    new = {r.doc_id: r for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id int, text string"), "key").collect()}
    first, second = re.findall(r"\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}", new[1].text)
    assert first.replace(" ", "") == second.replace("-", "") != "4111111111111111"
    digits = [int(d) for d in first.replace(" ", "")][::-1]
    assert sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0
    assert new[1].text.endswith("4111111111111112")
    mail = re.search(r"\S+@\S+\.com", new[2].text)[0]
    assert mail != "ann@mail.example.com" and mail in new[3].text
    year, month, day = re.search(r"(\d{4})-(\d\d)-(\d\d)", new[2].text).groups()
    assert f"{day}.{month}.{year}" in new[3].text
    assert (new[4].text, new[5].text, new[6].text) == ("version 4.0. of 1999", None, "")


def test_no_personal_data_stays_beside_other_numbers(spark):
    # all values are made up for this test
    card, token = "4111 1111 1111 1111", "token=" + "aB3x" * 150
    texts = [
        f"{card} 12/25", f"{card} 10.20.30.40", f"12/2025 {card} 123", f"12/25 {card}", f"8123 {card}", f"{card} {card}",
        "4111111111111111 123", "3782 822463 10005 12/25", "41111111 11111111", f"{token} end", "1990 1991 1992 1993 1994 1995",
    ]
    rows = pseudonyms.pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "key").orderBy("doc_id").collect()
    new = [r.text for r in rows]
    assert [len(t) for i, t in enumerate(new) if i != 1] == [len(t) for i, t in enumerate(texts) if i != 1]
    assert not any(part in t for t in new[:9] for part in ("1111", "10.20.30.40", "822463"))
    assert new[0].endswith(" 12/25") and new[0][:19] == new[1][:19] == new[5][:19] == new[5][20:]
    assert rows[1].kinds == ["address", "card"] and rows[5].n_values == 2
    assert "aB3x" * 3 not in new[9] and new[9].endswith(" end")
    assert new[10] == texts[10]


def test_a_long_credential_is_replaced_as_a_whole(spark):
    # made up for this test
    text = "token=" + "aB3x" * 50_000 + " end"
    new = pseudonyms.pseudonymise(spark.createDataFrame([(1, text)], "doc_id int, text string"), "key").first().text
    assert len(new) == len(text) and new.endswith(" end") and "aB3x" * 3 not in new


def test_long_rows_of_groups_that_pass_as_cards(spark):
    text = "8888 " * 20_000  # made up: every four groups pass Luhn's check, so they are one long value
    row = pseudonyms.pseudonymise(spark.createDataFrame([(1, text)], "doc_id int, text string"), "key").first()
    assert row.n_values == 1 and row.kinds == ["card"]
    assert row.text != text and re.sub(r"\d", "8", row.text) == text


def test_number_permutation_is_one_to_one(spark):
    moved = spark.range(12 * 17).select(pseudonyms.permute_number(F.col("id"), (12, 17), "key").alias("n")).collect()
    assert sorted(r.n for r in moved) == list(range(12 * 17))


def test_benchmark_passages(spark, docs, empty, texts):
    long = next(t for t in texts.values() if t and 100 < len(t.split()) < 250)
    items = spark.createDataFrame([(1, " ".join(long.split()[10:40]).upper()), (2, "one"), (3, None), (4, "...")], "item_id int, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    windows = set()
    for r in items.collect():
        w = word.findall(lower(r.text))
        windows |= {tuple(w[k : k + 13]) for k in range(max(len(w) - 13, 0) + 1)} if w else set()
    for r in decontamination.find_benchmark(docs, items).collect():
        w, hit = word.findall(lower(texts[r.doc_id])), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
        assert (r.n_words, r.n_hit) == (len(w), len(hit))
        assert {k for s in r.spans for k in range(s.start, s.end)} == hit
    assert decontamination.find_benchmark(empty, items).collect() == []
    assert all(r.n_hit == 0 for r in decontamination.find_benchmark(docs, items.limit(0)).collect())


def test_similar_documents(docs, empty, texts):
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    component = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]) and component[i] != component[j]:
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = {k: new if c == old else c for k, c in component.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.group_similar(docs).collect()}
    assert found == {i: (len(sets[i]), component[i]) for i in sets}
    assert jaccard_join.group_similar(empty).collect() == []


def test_languages_of_held_out_texts(spark, empty):
    rng, rows = random.Random(5), []
    for lang, letters in (("aa", "abcde"), ("bb", "bcdfg"), ("cc", "xyzéa")):
        rows += [(" ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(20)), lang) for _ in range(40)]
    rng.shuffle(rows)
    table = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate(rows)], "doc_id int, text string, lang string")
    model = language_id.train(table.where("doc_id % 4 != 0"))
    tested = language_id.identify(table.where("doc_id % 4 = 0"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in tested]) > 0.9
    odd = language_id.identify(spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id int, text string"), model).collect()
    assert [(r.lang_pred, r.score) for r in odd] == [("und", 0.0)] * 3
    assert language_id.identify(table.limit(3), language_id.train(empty)).count() == 3
    # another script has a nearest language, too, but is marked
    strange = language_id.identify(spark.createDataFrame([(1, "текст на другом языке")], "doc_id int, text string"), model).first()
    assert strange.lang_pred in ("aa", "bb", "cc") and strange.unfamiliar
    assert not any(r.unfamiliar for r in tested)


def test_only_texts_in_no_known_language_are_dropped(spark):
    texts = ["some words of a text", "more words of this text", "текст на другом языке", "12 !?", None, "a text of some words"] * 4
    stays = lambda lang: {r.doc_id % 6 for r in corpus_pipeline.known_language(spark, spark.createDataFrame([(i, t, lang if i % 6 != 2 else None) for i, t in enumerate(texts)], "doc_id int, text string, lang string"), "").collect()}
    assert stays(None) == {0, 1, 2, 5}
    assert stays("en") == {0, 1, 5}


def test_quality_of_held_out_texts():
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9)))
    good = [("\n".join(" ".join(word() for _ in range(12)) + "." for _ in range(rng.randint(1, 6)))).encode() for _ in range(120)]
    bad = [("\n".join(" ".join(word() + "$$$" for _ in range(12)) for _ in range(rng.randint(1, 6)))).encode() for _ in range(60)]
    field = quality.fit(good[:80] + bad[:40], np.array([1.0] * 80 + [0.0] * 40))
    assert (field.scores(good[80:]) >= 0.7).all() and (field.scores(bad[40:]) < 0.7).all()
    assert list(field.scores([None, b"", b" \n"])) == [0, 0, 0]


def test_quality_is_learned_from_labelled_documents(spark):
    # sentences and symbols made up for this test
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9)))
    text = lambda good: "\n".join(" ".join(word() + ("" if good else "$#") for _ in range(9)) for _ in range(4))
    rows = [(i, text(i % 3), int(i % 3 > 0)) for i in range(150)] + [(200, None, 1), (201, "", 0), (202, "x" * 30_000, 0)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows], "doc_id int, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(0, None), (999, 1)], "doc_id int, quality int")
    field = quality.train(docs.where("doc_id % 5 != 0"), labels)
    assert (field.stay != 0).all()
    found = {r.doc_id: r for r in quality.score_quality(docs, field).collect()}
    assert all(found[i].predicted == q for i, _, q in rows[:150]) and len(found) == len(rows)
    assert [found[i].score for i in (200, 201)] == [0, 0]
    untaught = quality.train(docs.limit(0), labels)
    assert quality.score_quality(docs.limit(0), untaught).collect() == []
    assert quality.score_quality(docs.where("doc_id = 1"), untaught).first().score == 0.5


def test_neighbouring_labels_equal_a_sum_over_all_labellings():
    nodes, stay, lengths = np.array([0.5, -1.0, 2.0, 0.3]), np.array([0.7, 1.2]), np.array([4])
    total, pairs = 0.0, np.zeros((2, 3))
    for labels in range(16):
        y = np.array([labels >> i & 1 for i in range(4)])
        both = np.stack([y[1:] * y[:-1], (1 - y[1:]) * (1 - y[:-1])])
        weight = np.exp(nodes @ y + (stay @ both).sum())
        total += weight
        pairs += weight * both
    forward, backward = quality.messages(nodes, lengths, stay)
    assert np.allclose(quality.alike((nodes + forward)[:-1], (nodes + backward)[1:], stay), pairs / total)


def test_line_probabilities_equal_a_sum_over_all_labellings():
    nodes, stay = np.array([0.5, -1.0, 2.0, 0.3]), np.array([0.7, 1.2])
    weights = np.zeros(4)
    total = 0.0
    for labels in range(16):
        y = [labels >> i & 1 for i in range(4)]
        weight = np.exp(sum(n for n, v in zip(nodes, y) if v) + sum(stay[0] if a else stay[1] for a, b in zip(y, y[1:]) if a == b))
        total += weight
        weights += weight * np.array(y)
    assert np.allclose(quality.marginals(nodes, np.array([4]), stay), weights / total)


def fewest_sequences(lengths: list[int], capacity: int) -> int:
    """Martello and Toth's lower bound: no two pieces over half the capacity share a sequence."""
    best = 0
    for small in range(capacity // 2 + 1):
        large = [n for n in lengths if n > capacity - small]
        middle = [n for n in lengths if capacity // 2 < n <= capacity - small]
        rest = sum(n for n in lengths if small <= n <= capacity // 2) - (len(middle) * capacity - sum(middle))
        best = max(best, len(large) + len(middle) + max(0, -(-rest // capacity)))
    return best


def test_packing_holds_every_token_once(docs, empty, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(token_file("word_bpe_49k.json"))
    rows = packing.pack(docs, token_file("word_bpe_49k.json"), 256).collect()
    found = {(r.doc_id, r.start): (r.length, r.ids_crc32) for r in rows}
    expected = {}
    for i, t in texts.items():
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        expected |= {(i, k): (len(ids[k : k + 256]), zlib.crc32(ids[k : k + 256].tobytes())) for k in range(0, len(ids), 256)}
    assert found == expected
    used = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used[r.sequence_id]
        used[r.sequence_id] += r.length
    assert max(used.values()) <= 256 and len(used) <= fewest_sequences([r.length for r in rows], 256) + 2
    assert packing.pack(empty, token_file("word_bpe_49k.json")).collect() == []


def test_words_are_encoded_once_whatever_their_case_and_marks():
    from tokenizers import Tokenizer

    path = token_file("word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        encoder = packing.WordEncoder(f.read())
    asked, merge = [], encoder.bpe.merge
    encoder.bpe.merge = lambda word: asked.append(word) or merge(word)
    library = Tokenizer.from_file(path)
    for text in ("Orchard, orchard (ORCHARD orchard!", "orchard. Orchard", "Élan élan; ΟΔΟΣ οδος. it's"):
        (ids,) = encoder.encode(pa.array([text]))
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert asked.count("orchard") == 2  # alone, and behind the bracket


def test_a_full_table_of_words_forgets_rare_ones():
    from tokenizers import Tokenizer

    path = token_file("word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        encoder = packing.WordEncoder(f.read(), 60)
    library = Tokenizer.from_file(path)
    for n in range(40):
        text = f"often, {'pqrs'[n % 4] * (n + 1)}x {n} Often."
        (ids,) = encoder.encode(pa.array([text]))
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert len(encoder.ids) <= 60
    assert "often" in encoder.row and "px" not in encoder.row


def test_repeated_bytes_go(docs, empty, texts):
    size, data = 50, {i: (t or "").encode() for i, t in texts.items()}
    counts = Counter(b[k : k + size] for b in data.values() for k in range(len(b) - size + 1))
    found = {r.doc_id: bytes(r.kept) for r in repeated_text.remove_repeats(docs, size).collect()}
    for i, b in data.items():
        gone = np.zeros(len(b) + 1, int)
        for k in range(len(b) - size + 1):
            if counts[b[k : k + size]] > 1:
                gone[k] += 1
                gone[k + size] -= 1
        kept = bytes(c for c, g in zip(b, np.cumsum(gone)) if not g)
        assert found.get(i, b) == kept
    assert repeated_text.remove_repeats(empty).collect() == []


def test_repeated_strings_by_parsing():
    rng = random.Random(1)
    for _ in range(200):
        size = rng.choice([9, 12, 50, 130])
        letters = rng.choice([b"a", b"ab", b"\0\1", b"abcdefgh ", bytes(range(256))])
        base = [bytes(rng.choice(letters) for _ in range(rng.randint(size, 500))) for _ in range(3)]
        made = [b"".join(rng.choice(base)[rng.randint(0, 60) :] for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(1, 9))]
        made = [t * rng.randint(1, 2) for t in made if len(t) >= size]
        counts = Counter(t[i : i + size] for t in made for i in range(len(t) - size + 1))
        found = phrase_order.repeated_starts(made, size) if made else []
        assert [f.tolist() for f in found] == [[counts[t[i : i + size]] > 1 for i in range(len(t) - size + 1)] for t in made]


def test_phrases_of_a_common_key_are_dealt_out(spark, docs, monkeypatch):
    kept = lambda: {r.doc_id: (r.spans, bytes(r.kept)) for r in repeated_text.remove_repeats(docs, 50).collect()}
    whole, sizes, tally = kept(), spark.sparkContext.accumulator(0), repeated_text.spans_of_common_keys

    def watched(cut, length):
        parts = cut.groupBy("key", "part").agg(F.count("*").alias("n"), F.sum(F.octet_length("context")).alias("size"))
        sizes.add(parts.where("n > 1").agg(F.max("size")).first()[0] or 1)
        return tally(cut, length)

    monkeypatch.setattr(repeated_text, "PART", 300)
    monkeypatch.setattr(repeated_text, "spans_of_common_keys", watched)
    assert kept() == whole
    assert 0 < sizes.value < 3000


def test_crowded_tiles_are_compared_by_pairs_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CROWD", 4)
    sizes = [20] * 30 + [20, 22, 25, 26, 27, 30, 40, 80]
    rows = [(1, i, n, 0 if i < 30 else i) for i, n in enumerate(sizes)]
    table = spark.createDataFrame(rows, "tile long, doc_id long, n_shingles long, cluster long")
    pairs, compared = {}, set()
    for r in jaccard_join.block_pairs(table, spark.createDataFrame([(1, len(rows))], "tile long, n long"), 75).collect():
        pairs.setdefault((r.x, r.y), []).append((r.doc_id, r.block))
    for (x, y), own in pairs.items():
        compared |= {(a, b) for a, k in own for b, m in own if a < b and (x == y or k != m)}
        assert len(own) < 30
    wanted = {(a, b) for _, a, n, c in rows for _, b, m, d in rows if a < b and c != d and 100 * min(n, m) >= 75 * max(n, m)}
    assert wanted <= compared
    assert not any(b < 30 for _, b in compared)


def test_documents_of_a_crowded_tile_group_alike(spark, monkeypatch):
    shared = " ".join(f"s{i}" for i in range(52))
    texts = [f"{shared} " + " ".join(f"d{d}w{i}" for i in range(12)) for d in range(20)]
    texts.append(texts[5] + " more")
    called, pairs = [], jaccard_join.block_pairs
    monkeypatch.setattr(jaccard_join, "CROWD", 4)
    monkeypatch.setattr(jaccard_join, "block_pairs", lambda *a: called.append(1) or pairs(*a))
    found = jaccard_join.group_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i for i in range(20)} | {20: 5}
    assert called


def test_bitmaps_never_understate_an_overlap():
    rng = np.random.default_rng(9)
    pool = jaccard_join.mixed(np.arange(1, 40_000, dtype=np.uint64))
    sets = [np.sort(rng.choice(pool, n, replace=False)) for n in (1, 900, 2047, 2049, 2600, 5000, 9000, 20_000)]
    sets.append(np.union1d(sets[3][:2000], sets[1]))
    bits, every = jaccard_join.Bitmaps([jaccard_join.bitmap(s) for s in sets]), np.arange(len(sets))
    for i, s in enumerate(sets):
        common = np.array([len(np.intersect1d(s, t)) for t in sets])
        total = np.array([len(s) + len(t) for t in sets])
        for differ in (bits.differ(every, bits, np.array([i])), bits.differ(every, bits, np.full(len(sets), i))):
            assert ((total - differ) // 2 >= common).all() and differ[i] == 0
    unlike = bits.differ(np.array([5]), bits, np.array([6]))[0]
    assert (14_000 - unlike) / 2 < 0.6 * 9000


@pytest.mark.parametrize("seed", range(4))
def test_evolution_needs_fewer_sequences_than_best_fit(seed):
    rng, lengths = np.random.default_rng(seed), []
    for _ in range(20):  # three pieces fill a sequence, which best fit doesn't find
        a = int(rng.integers(380, 490))
        b = int(rng.integers(251, (1000 - a) // 2 + 1))
        lengths += [a, b, 1000 - a - b]
    lengths.sort(reverse=True)
    numbers = packing.evolve(lengths, [], 1000, seed)
    assert max(np.bincount(numbers, weights=lengths)) <= 1000
    assert max(numbers) + 1 < len(packing.Packing(lengths, 1000).best_fit(list(range(60))).bins)
