"""Text operators against brute force and exact round trips, on rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from shiftlens.llm import packing, pieces, quality, repeats, secrets, sharding, simhash

WORD = re.compile("[^\x20\x09-\x0D]+")
# Invented sentences; "odd" texts are null, empty, blank, very long or repeated.
RANDOM = random.Random(5)
VOCABULARY = ["river", "Stone", "über", "walks,", "on.", "été", "42", "the", "a"]


def prose(n: int) -> str:
    return " ".join(RANDOM.choice(VOCABULARY) for _ in range(n))


SHARED = prose(60)
TEXTS = [None, "", " \n\t", "one", "one two", prose(5000), "Same words " * 80, SHARED, SHARED, f"{prose(40)}\n{SHARED} {prose(9)}",
         f"x  {SHARED}", prose(200), prose(34), prose(35)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "clash", 0.5) for k, t in enumerate(TEXTS)] + [(3, "one", "clash", 0.5), (None, "no id", "clash", 0.5)]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, score double").repartition(3)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_repeated_passages_equal_brute_force(docs):
    given = [(r.doc_id, WORD.findall(r.text or "")) for r in docs.collect()]
    times = Counter(tuple(w[k:k + 35]) for _, w in given for k in range(len(w) - 34))
    want = []
    for key, words in given:
        gone = {j for k in range(len(words) - 34) if times[tuple(words[k:k + 35])] > 1 for j in range(k, k + 35)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        want.append((key, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert rows_of(repeats.passage_report(docs)) == sorted(want, key=repr)
    cut = {r.doc_id: r.text for r in repeats.cut_repeats(docs).collect()}
    assert cut[0] is None and cut[11] == TEXTS[11] and cut[7] == ""


def test_small_groups_of_suffixes_find_the_same_repeats(spark):
    # Made-up texts that share stretches of every length around the window's, in changing company.
    rng = random.Random(11)
    shared = [" ".join(rng.choice("abc") for _ in range(n)) for n in (3, 5, 6, 7, 9, 14)]
    texts = [" ".join(rng.choice([*shared, *"abcdefgh"]) for _ in range(12)) for _ in range(60)]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    split = [t.split() for t in texts]
    times = Counter(tuple(w[k:k + 6]) for w in split for k in range(len(w) - 5))
    want = {}
    for key, words in enumerate(split):
        gone = {j for k in range(len(words) - 5) if times[tuple(words[k:k + 6])] > 1 for j in range(k, k + 6)}
        want[key] = " ".join(w for k, w in enumerate(words) if k not in gone)
    for size in (1, 4, 1000):
        found = repeats.without_repeats(made, window=6, seed_words=2, group_suffixes=size).select("row.doc_id", "kept")
        assert {r.doc_id: " ".join(r.kept.split()) for r in found.collect()} == want


def test_suffixes_below_deep_nodes():
    prefixes = np.array([5, 5, 5, 9, 9, 5, -1])
    rests = np.array([[1, 2], [1, 3], [1, 2], [1, 2], [7, 2], [1, 2], [1, 3]], dtype=np.uint64)
    assert repeats.below_deep_nodes(prefixes, rests).tolist() == [True, False, True, False, False, True, False]
    assert repeats.below_deep_nodes(prefixes[:1], rests[:1]).tolist() == [False]


def test_simhash_groups_equal_brute_force(docs):
    got = {r.doc_id: r for r in simhash.simhash_report(docs).collect()}
    prints = {}
    for key, text in enumerate(TEXTS):
        words = (text or "").encode().lower().split() if (text or "").isascii() else None
        if words is None:
            continue
        codes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        prints[key] = sum(1 << b for b in range(64) if 2 * sum(c >> b & 1 for c in codes) > len(codes))
        assert got[key].fingerprint == f"{prints[key]:016x}"
    assert [got[k].component_id for k in (0, 1, 2, 7, 8)] == [0, 0, 0, 7, 7]
    assert got[None].component_id is None


def test_pairs_a_few_bits_apart_are_all_found(spark):
    codes = [RANDOM.getrandbits(64) for _ in range(40)]
    codes += [c ^ sum(1 << b for b in RANDOM.sample(range(64), k)) for c in codes for k in (1, 2, 3)]
    frame = spark.createDataFrame([(k, int(np.uint64(c).astype(np.int64))) for k, c in enumerate(codes)], "key long, fingerprint long")
    want = {(a, b) for b in range(len(codes)) for a in range(b) if (codes[a] ^ codes[b]).bit_count() <= 2}
    assert {tuple(r) for r in simhash.close_pairs(frame, 2).collect()} == want


def test_one_document_of_each_group_stays(docs):
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and {0, 3, 7}.issubset(ids) and not {1, 2, 8}.intersection(ids)


def test_a_shared_id_removes_and_connects_nothing(spark):
    draw = random.Random(8)
    river, stone = (" ".join(draw.choice(VOCABULARY) for _ in range(200)) for _ in range(2))
    frame = spark.createDataFrame([(5, river), (5, stone), (5, stone), (6, stone), (7, river)], "doc_id long, text string")
    assert rows_of(simhash.one_of_each(frame)) == sorted([(5, river), (5, stone)], key=repr)
    frame = spark.createDataFrame([(5, river), (5, stone), (4, stone), (7, river)], "doc_id long, text string")
    assert rows_of(simhash.one_of_each(frame)) == sorted([(5, river), (4, stone)], key=repr)
    found = {(r.key, r.component) for r in simhash.near_duplicates(frame).collect()}
    assert found == {(5, 5), (5, 4), (4, 4), (7, 5)}


def test_secret_spans_equal_plain_expressions():
    # Random mixtures of made-up key words, quotes and characters; none is a real credential.
    parts = ["token", "PassWd", "api_key", "=", ":", " ", '"', "AKIA", "0123456789", "abcdef", "é", "ABCDEFGH", "\n", "secret", ""]
    texts = [None, "", *("".join(RANDOM.choice(parts) for _ in range(RANDOM.randint(0, 30))) for _ in range(3000))]
    plain = [("assign", re.compile(secrets.RULES[0][1], re.ASCII), 2, 6), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
             ("hex", re.compile("[0-9a-f]+"), 0, 24)]
    for text, found in zip(texts, secrets.spans_of(secrets.scanner(), texts)):
        want = sorted((m.start(), n, kind, m.end()) for n, (kind, rule, group, least) in enumerate(plain)
                      for m in rule.finditer(text or "") if len(m[group]) >= least)
        assert [s for s in found if s[0] in ("assign", "access", "hex")] == [(k, a, b) for a, _, k, b in want]
    assert secrets.masked("a token=abcdefgh b", [("assign", 2, 16)]) == "a [SECRET] b"


def test_rules_that_cannot_grow_byte_by_byte_are_refused():
    with pytest.raises(ValueError):
        secrets.scanner([("pairs", "a(bc)+", 0, 1)])


@pytest.mark.parametrize("end", ["\nxYz12==\n-----END RSA PRIVATE KEY-----", "\nab\n-----END RSA PRIVATE KEY-----", "\nxYz12==", ""])
@pytest.mark.parametrize("head", ["", "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-256-CBC,00\n\n"])
def test_private_keys_are_masked_whole(end, head):
    # A made-up key, cut off in some cases.
    lines = ["Q" + "0aZ+/9bYtK7" * 5 + str(k) for k in range(4)]
    for gap in ("\n", "\\n"):
        key = f"-----BEGIN RSA PRIVATE KEY-----\n{head}" + "\n".join(lines) + end
        text = f"é before {key} and after".replace("\n", gap) if not head else f"é before {key} and after"
        assert secrets.masked(text, secrets.spans_of(secrets.scanner(), [text])[0]) == "é before [SECRET] and after"


def test_secret_report_covers_every_row(docs):
    assert secrets.secret_report(docs).count() == docs.count()
    assert rows_of(secrets.mask_secrets(docs)) == rows_of(docs)


def test_packed_pieces_restore_every_document(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_NAME)
    whole = Tokenizer.from_file(path)
    pieces_of, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs.where("doc_id is not null and doc_id <> 3")).collect():
        pieces_of[r.doc_id].append((r.start, bytes(r.ids), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for key, text in enumerate(TEXTS):
        if key != 3:
            ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
            assert b"".join(p[1] for p in sorted(pieces_of[key])) == ids.tobytes()
            assert {p[2] for p in pieces_of[key]} == {len(ids)}
    lengths = []
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        lengths.append(end)
    assert max(lengths) == 1024 and sum(n < 1024 for n in lengths) == 1


@pytest.mark.parametrize("text", ["a  b", "  a", " a\n\n b ", "it's <|endoftext|> x", "x　 y\0 z", "\n", "foo, bar... baz!"])
def test_remembered_stretches_give_the_tokenizers_ids(text):
    tokens = packing.token_ids(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_NAME))
    assert tokens([text, text])[1] == tokens._ids(text)


def test_a_word_is_encoded_once_whatever_mark_follows():
    tokens = packing.TokenIds(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_NAME))
    tokens(["a word, a word. word; word! word|\nword"])
    assert sorted(tokens.known) == sorted(["a", " a", " word", "\nword", ",", ".", ";", "!", "|"])


def test_texts_cut_at_odd_characters_give_the_tokenizers_ids():
    tokens = packing.TokenIds(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_NAME))
    # Made-up texts of blanks of all kinds, marks, wide letters and a control string.
    parts = ["a", "b", "Z", "0", "19", ".", ",", "'s", "_", " ", "  ", "\n", "\t", "\r", "\v", "\0", "\x1c", "\x85", "\xa0", "\u2003", "\u2028",
             "\u3000", "é", "à", "ß", "中", "倀", "\u0301", "²", "😀", " the", "<|endoftext|>"]
    choose = random.Random(7)
    texts = [None, *("".join(choose.choices(parts, k=choose.randrange(12))) for _ in range(5000)), None]
    found = tokens(pa.array(["cut off", *texts]).slice(1))
    assert found == [tokens._ids(t or "") for t in texts]


def test_pieces_equal_the_models_own_and_decode(docs):
    coder = pieces.coder(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_NAME))
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_NAME))
    for text in [*filter(None, TEXTS), "a   b", " " * 40 + "x", "日本\n\nﬁ", "a" * 300, "1.5, 2!"]:
        ids = coder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == model.encode(text) and coder.decode(ids) == text
    parts = list(coder.stream("▁" + TEXTS[5].replace(" ", "▁")))
    assert len(parts) > 100  # given out while the text is read
    encoded = pieces.encoded(docs)
    assert encoded.where("exact").count() == docs.count()
    assert {r.doc_id: r.text for r in pieces.decoded(encoded).collect()}[9] == TEXTS[9]


def test_shards_depend_on_key_and_count_only(docs):
    rows = sharding.shard_report(docs).collect()
    assert all(r.grown_shard in (r.shard, 24) for r in rows)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        if r.doc_id is not None:
            text = (TEXTS[r.doc_id] or "").encode()
            assert (r["size"], r.text_crc32) == (len(text) + 8, zlib.crc32(text))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_weights_share_out_the_records(spark):
    found = sharding.shard_records(spark.range(20000).selectExpr("id doc_id", "'' text"), (1.0, 3.0)).groupBy("shard").count()
    counts = {r.shard: r["count"] for r in found.collect()}
    assert 0.23 < counts[0] / 20000 < 0.27


def test_quality_on_held_out_documents(spark, small_tables):
    documents, labels = (spark.read.parquet(f"{small_tables}/{n}.parquet") for n in ("documents", "labels"))
    report = quality.quality_report(documents, labels)
    judged = report.where("held_out").join(labels.dropDuplicates(["doc_id"]), "doc_id").selectExpr("avg(int(predicted = quality))")
    assert judged.first()[0] > 0.93
    assert report.count() == documents.count()


def test_quality_without_labels_and_rows(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality.quality_report(docs, labels).collect()} == {0.5}
    assert quality.quality_report(docs.limit(0), labels).count() == 0


def test_empty_tables(spark, docs):
    none = docs.where("false")
    for report in (repeats.passage_report, simhash.simhash_report, secrets.secret_report, packing.packing_report,
                   pieces.encoding_report, sharding.shard_report):
        assert report(none).count() == 0
