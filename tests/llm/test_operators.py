"""Training-data operators against plain versions of the same computation, odd rows included."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from termweave.llm import exactdedup, fingerprints, jobs, packing, simhash, tokenfiles, wordtable
from termweave.llm.storage import open_for_reading
from termweave.llm.tokens import WordEncoder, read_tokenizer, tokenizer_path

# All texts below are made up for the tests.
ODD = [None, "", "  \n", "one", "One, two. three", "a<|endoftext|>b <|endoftext|>.", "It's 12 O'Clock — ½ 한글 é́",
       "x\x1cy\u0085z w", "same words again and again", "same words again and again", "ΟΔΟΣ İstanbul ſ ﬁ 😀 �",
       "word " * 3000, "long" * 2000]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    words = ["the", "Rain,", "falls", "on.", "quiet", "roofs", "and", "gardens", "während", "été", "niño", "2026"]
    texts = ODD + [" ".join(rng.choices(words, k=rng.randint(1, 400))) for _ in range(150)]
    texts += [texts[40], texts[40] + " end", texts[41]]
    rows = [(i * 3, t, "clash", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, h string").repartition(4, "doc_id")


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer(tokenizer_path())


@pytest.fixture(scope="module")
def encoded(texts, tokenizer):
    library = WordEncoder(tokenizer).tokenizer
    return {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def _empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def _bytes(ids):
    return np.array(ids, dtype="<u4").tobytes()


def test_word_encoder_forgets_without_changing_results(tokenizer, texts, encoded):
    encoder = WordEncoder(tokenizer, remember=10)
    assert all(encoder.encode(t).tolist() == encoded[i] for i, t in texts.items())


def test_token_files_round_trip(spark, docs, encoded, tokenizer, tmp_path):
    folder = str(tmp_path / "files")
    index = tokenfiles.write_token_files(docs, folder, tokenizer, end_id=2, sequence_length=64)
    got = {r.doc_id: (r.start, bytes(r.ids)) for r in tokenfiles.read_token_files(spark, folder).collect()}
    start = 0
    for doc_id in sorted(encoded):
        ids = [*encoded[doc_id], 2]
        assert got.pop(doc_id) == (start, _bytes(ids))
        start += len(ids)
    assert not got
    import pyarrow as pa
    with open_for_reading(index.first()["file"]) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
        assert batch.column("input_ids").type.list_size == batch.column("mask").type.list_size == 64


def test_token_files_of_no_documents(spark, tokenizer, tmp_path):
    tokenfiles.write_token_files(_empty(spark), str(tmp_path / "none"), tokenizer, end_id=2)
    assert tokenfiles.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_word_table_encodes_and_decodes(spark, docs, texts, encoded, tokenizer):
    library = WordEncoder(tokenizer).tokenizer
    rows = wordtable.encode(docs, tokenizer, block_characters=5000, decode=True)
    got = {r.doc_id: (bytes(r.ids), r.decoded, r.again) for r in
           rows.select("*", wordtable.decoded(spark, tokenizer).alias("again")).collect()}
    texts = {i: library.decode(ids, skip_special_tokens=False) for i, ids in encoded.items()}
    assert got == {i: (_bytes(ids), texts[i], texts[i]) for i, ids in encoded.items()}
    assert wordtable.encode(_empty(spark), tokenizer).count() == 0


def _plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\v\f\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_components(prints, radius):
    ids, part = sorted(prints), {}
    for i in ids:
        if i not in part:
            part[i], todo = i, [i]
            while todo:
                at = todo.pop()
                for j in ids:
                    if j not in part and (prints[at] ^ prints[j]).bit_count() <= radius:
                        part[j] = i
                        todo.append(j)
    return part


def test_near_duplicates_match_all_pairs(spark, docs, texts):
    prints = {i: _plain_fingerprint(t) for i, t in texts.items()}
    part = _plain_components(prints, 4)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {i: (prints[i], part[i]) for i in texts}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(part.values()))
    assert simhash.near_duplicate_groups(_empty(spark)).count() == 0


@pytest.mark.parametrize("most", [2, 2048])
def test_near_links_connect_every_close_pair(spark, most):
    rng = random.Random(1)
    prints = {0, 2**64 - 1, 2**63}
    for _ in range(12):
        at = rng.getrandbits(64)
        for _ in range(8):
            prints.add(at)
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                at ^= 1 << bit
    rows = spark.createDataFrame([(simhash._signed(p),) for p in prints], "fingerprint long")
    links = [(r.a % 2**64, r.b % 2**64) for r in simhash.near_links(rows, 4, most).collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    part = {p: p for p in prints}
    for _ in prints:
        for a, b in links:
            part[a] = part[b] = min(part[a], part[b])
    assert part == _plain_components({p: p for p in prints}, 4)


def test_masks_cover_every_choice_of_positions():
    from itertools import combinations
    masks = simhash.covering_masks(2)
    assert all(any(not m & (1 << i | 1 << j) for m in masks) for i, j in combinations(range(64), 2))


def test_exact_duplicates(spark, docs, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t or ""].append(i)
    want = {i: (max(g), len(g), i == max(g), sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    rows = exactdedup.mark_exact_duplicates(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == want
    kept = exactdedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(map(max, groups.values()))


def test_exact_duplicates_with_repeated_rows_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, None), (None, "b")], "doc_id long, text string")
    assert Counter((r.doc_id, r.text) for r in exactdedup.drop_exact_duplicates(rows).collect()) == \
        Counter([(1, "a"), (None, None), (None, "b")])
    assert exactdedup.drop_exact_duplicates(_empty(spark)).count() == 0
    assert exactdedup.mark_exact_duplicates(_empty(spark)).count() == 0


def test_a_filter_in_many_parts_finds_every_repeated_hash_and_few_others(spark):
    hashes = spark.range(40_000).select(F.xxhash64(F.when(F.col("id") < 2_000, F.col("id") % 700).otherwise(F.col("id"))).alias("h"))
    test = exactdedup.repeated_filter(hashes, part_bits=1 << 14)
    found = Counter(r.h for r in hashes.where(test(F.col("h"))).collect())
    repeated = {h: n for h, n in Counter(r.h for r in hashes.collect()).items() if n > 1}
    assert len(repeated) == 700 and repeated.items() <= found.items()
    assert sum(found.values()) - 2_000 < 0.03 * 38_000


def test_packing_fills_sequences_without_gaps(spark, docs, encoded, tokenizer):
    pieces = packing.cut_documents(docs, tokenizer, end_id=0, capacity=512)
    rows = packing.pack(pieces, 512, rows_per_group=20).collect()
    text = defaultdict(dict)
    for r in rows:
        text[r.doc_id][r.piece] = (r.start, r.length, bytes(r.ids))
    for i, ids in encoded.items():
        ids = [*ids, 0]
        assert text[i] == {at // 512: (at, len(ids[at:at + 512]), _bytes(ids[at:at + 512]))
                           for at in range(0, len(ids), 512)}
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 512
    assert len(sequences) <= -(-sum(r.length for r in rows) // 512) + 2
    assert packing.pack(packing.cut_documents(_empty(spark), tokenizer, 0)).count() == 0


def test_packed_table_holds_every_token(docs, encoded):
    text = defaultdict(list)
    for r in jobs.pack_table(docs).collect():
        assert len(r.ids) == 4 * r.length and r.offset + r.length <= jobs.SEQUENCE_TOKENS
        text[r.doc_id].append((r.start, bytes(r.ids)))
    assert {i: b"".join(ids for _, ids in sorted(p)) for i, p in text.items()} == \
        {i: _bytes([*ids, 0]) for i, ids in encoded.items()}


def test_two_pieces_replace_a_smaller_one():
    plan = packing.plan_sequences({60: 1, 30: 1, 25: 1, 14: 1}, 100)
    first = sorted(plan[plan["sequence"] == 0]["length"])
    assert first == [14, 25, 60]


def test_prefix_hashes():
    one, two = fingerprints.PrefixHashes("hello world hello"), fingerprints.PrefixHashes("xhello wxrld")
    assert one.span(0, 5) == one.span(12, 5) == two.span(1, 5) != two.span(2, 5)
    assert one.common_extension(0, two, 1) == 7
    assert one.common_extension(12, one, 0) == 5
    assert fingerprints.PrefixHashes("").common_extension(0, one, 0) == 0


def test_fingerprints_of_edits(spark, docs, texts):
    rows = {r.doc_id: r for r in fingerprints.fingerprint_edits(docs).collect()}
    order = sorted(texts)
    marks = defaultdict(set)
    for i, following in zip(order, [*order[1:], order[0]]):
        text, change = texts[i] or "", len(texts[i] or "") // 4
        edited = text[:len(text) - change] + (texts[following] or "")[:change]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
        assert 0 <= rows[i].near_next <= 1 and rows[i].common_prefix >= len(text) - change
        marks[text].add(rows[i].fingerprint)
        marks[edited].add(rows[i].edited_fingerprint)
    assert all(len(m) == 1 for m in marks.values())
    assert len({next(iter(m)) for m in marks.values()}) == len(marks)
    assert fingerprints.fingerprint_edits(_empty(spark)).count() == 0
    single = fingerprints.fingerprint_edits(spark.createDataFrame([(None, "abcdefgh")], "doc_id long, text string"))
    assert single.first().edited_sha256 == sha256(b"abcdefab").hexdigest()


def test_checksums_match_zlib(spark):
    assert spark.sql("SELECT crc32(X'01000000') AS c").first().c == zlib.crc32(_bytes([1]))


def test_columns_named_like_inner_ones_are_kept(spark):
    rows = spark.createDataFrame([(1, "a b c d e", 7, 8), (2, "a b c d e", 9, 10)], "doc_id long, text string, _id int, kept_id int")
    assert [tuple(r) for r in simhash.drop_near_duplicates(rows).collect()] == [(1, "a b c d e", 7, 8)]
    pieces = spark.createDataFrame([(5, 1, 2, 3, 4), (3, 6, 7, 8, 9)], "length int, _group int, group int, base int, place int")
    packed = packing.pack(pieces, 8)
    assert packed.columns == [*pieces.columns, "sequence_id", "offset"]
    assert {tuple(r)[:5] for r in packed.collect()} == {(5, 1, 2, 3, 4), (3, 6, 7, 8, 9)}


def test_one_text_may_fill_most_of_the_table(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 > 0, "same").otherwise(F.concat(F.lit("text "), F.floor(F.col("id") / 8))).alias("text"))
    found = exactdedup.mark_exact_duplicates(rows)
    assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()
    sizes = {(r.keep_id, r.group_size): r.n for r in found.groupBy("keep_id", "group_size").agg(F.count("*").alias("n")).collect()}
    assert sizes[(3999, 3000)] == 3000 and sorted(set(sizes.values())) == [2, 3000] and len(sizes) == 501
