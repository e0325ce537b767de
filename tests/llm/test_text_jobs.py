"""Encoding, scoring, archives, sharding and the pipeline on small made-up rows, odd ones included."""

import base64
import gzip
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from stratum.llm.decontamination import find_test_items
from stratum.llm.files import shared_path
from stratum.llm.quality import MEASURES, document_quality, fit_positive_unlabelled, measure
from stratum.llm.sharding import EIGHT_SHARDS, NINE_SHARDS, assign_shards
from stratum.llm.subwords import encode_decode, load_codec
from stratum.llm.token_files import WordEncoder, read_token_files, write_token_files
from stratum.llm.toxicity import Lexicon, document_toxicity, learn_lexicon
from stratum.llm.web_archive import page_records, read_archives, read_range, write_archives

ODD_TEXTS = [
    None, "", " ", "   x", "a  b   c\n\n d\t e\n", "aaaaaaaaaaaaaaa", "foo<|endoftext|>bar <|endoftext|>", "\x1cab\x85 c", "it's we'll DON'T",
    "日本語 한국어 العربية", "é ՘a", "🙂🙂 👩‍👩‍👧", "\r\n a\r\nb", "Σίσυφος ΣΑΣ İstanbul ﬁ", "1234567890 12 3", "long " * 30000]


def tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def random_texts(n: int) -> list[str]:
    draw = random.Random(4)
    return ["".join(draw.choice("abcdeéñ 1!'\n  tshTHE.,🙂") for _ in range(draw.randint(1, 60))) for _ in range(n)]


def test_subwords_match_the_library(spark):
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    texts = ODD_TEXTS + random_texts(500)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in encode_decode(rows, "doc_id", "text", load_codec()).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.tokens, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_token_files_round_trip(spark):
    path = tokenizer_path("word_bpe_49k.json")
    library, texts = Tokenizer.from_file(path), ODD_TEXTS + random_texts(300)
    rows = [(None if i == 5 else 7 * i % 331, t) for i, t in enumerate(texts)]
    folder = shared_path(spark, "token-test")
    with open(path, encoding="utf-8") as source:
        write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text", WordEncoder(source.read(), 1), folder)
    got, start = read_token_files(spark, folder).orderBy("start").collect(), 0
    assert [r.id for r in got] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    wanted = {i: library.encode(t or "", add_special_tokens=False).ids + [1] for i, t in rows}
    for r in got:
        assert np.frombuffer(r.tokens, "<u4").tolist() == wanted[r.id] and r.start == start and r.n_tokens == len(wanted[r.id])
        start += r.n_tokens


def test_words_are_encoded_as_the_library_encodes_whole_texts():
    """Made-up texts of characters that change when composed or lower-cased, before signs above all."""
    path, draw = tokenizer_path("word_bpe_49k.json"), random.Random(8)
    library = Tokenizer.from_file(path)
    signs = [chr(c) for c in range(32, 0x3000)] + list("İıſßΣςσ\u212b\u0308\u0307\u0f52'stre.,!?;: \n\t") * 60
    texts = ["ANKARA BELEDİYESİ.", *("".join(draw.choices(signs, k=draw.randint(1, 30))) for _ in range(20_000))]
    with open(path, encoding="utf-8") as source:
        encoder = WordEncoder(source.read(), None)
    for text, packed in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(packed, encoder.dtype()).tolist() == library.encode(text, add_special_tokens=False).ids, ascii(text)


def test_only_unusual_words_take_the_long_way_through_the_library():
    path, slow = tokenizer_path("word_bpe_49k.json"), []
    with open(path, encoding="utf-8") as source:
        encoder = WordEncoder(source.read(), None)
    library = encoder._tokenizer()

    class Watched:
        def encode_batch_fast(self, words, **options):
            slow.extend(words)
            return library.encode_batch_fast(words, **options)

    encoder.library = Watched()
    text = "Plain words, größer*** ÉTÉ?! don't 42 naïve"
    assert np.frombuffer(encoder.encode([text])[0], encoder.kind).tolist() == library.encode(text, add_special_tokens=False).ids
    assert set(slow) == {",", "***", "?!", "don't", "42"}


def test_shards_only_lose_rows_to_the_new_one(spark):
    rows = spark.range(4000).selectExpr("id as doc_id", "'x' as shard").unionByName(spark.sql("select cast(null as bigint) doc_id, 'x' shard"))
    got = assign_shards(rows, "doc_id", EIGHT_SHARDS, NINE_SHARDS).toPandas()
    assert set(got["grown_shard"][got["grown_shard"] != got["shard"]]) == {8}
    for _, part in got.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part))) and 400 < len(part) < 600
    assert assign_shards(rows.limit(0), "doc_id", EIGHT_SHARDS).count() == 0


def test_more_weight_moves_rows_only_into_its_subtree(spark):
    heavier = {**EIGHT_SHARDS, "region-1": {**EIGHT_SHARDS["region-1"], "rack-3": {6: 1.0, 7: 3.0}}}
    got = assign_shards(spark.range(4000), "id", EIGHT_SHARDS, heavier).toPandas()
    moved = got[got["grown_shard"] != got["shard"]]
    assert len(moved) and set(moved["grown_shard"]) <= {4, 5, 6, 7}


def test_archives(spark):
    big = "<p>" + "payload " * 200
    pages = [(1, "http://a/ b", big), (2, "u", big), (9, None, big), (3, "u", "small"), (4, "u", "small"), (5, "u", None), (None, "u", big), (6, "u", "ü" * 50000)]
    archives = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), "page_id", "url", "html", shared_path(spark, "warc-test"))
    got = read_archives(archives, range_bytes=97).collect()
    assert len(got) == len(pages)
    by_id = {r.headers["warc-record-id"]: r for r in got}
    assert by_id["<urn:page:1>"].headers["warc-refers-to"] == "<urn:page:9>" and by_id["<urn:page:1>"].payload == b""
    assert by_id["<urn:page:9>"].payload == by_id["<urn:page:>"].payload == big.encode()
    assert by_id["<urn:page:4>"].headers["warc-type"] == "response" and by_id["<urn:page:6>"].payload == ("ü" * 50000).encode()


def test_page_records_tell_what_was_read(spark):
    digest = "sha1:" + base64.b32encode(hashlib.sha1(b"whole body").digest()).decode()
    said = {"warc-record-id": "<urn:page:1>", "x-payload-length": "10", "warc-payload-digest": digest}
    # The cut body is made up for the test.
    records = [(said | {"warc-type": "response"}, b"whole"), (said | {"warc-type": "revisit", "warc-refers-to": "<urn:page:2>"}, b"")]
    cut, revisit = page_records(spark.createDataFrame(records, "headers map<string,string>, payload binary")).orderBy("record_type").collect()
    assert tuple(cut) == (1, 5, hashlib.sha1(b"whole").hexdigest(), "response", None)
    assert tuple(revisit) == (1, 10, hashlib.sha1(b"whole body").hexdigest(), "revisit", 2)


def test_every_record_belongs_to_one_range():
    record = lambda body: gzip.compress(b"WARC/1.0\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body))
    stored = gzip.compress(b"WARC/1.0\r\nContent-Length: 9\r\n\r\n\x1f\x8b\x08magic!\r\n\r\n", compresslevel=0)  # the magic inside a record
    data = b"".join([record(os.urandom(300)), stored, record(b""), record(b"x" * 5000)])
    whole = [at for at, _ in read_range(pa.BufferReader(data), 0, len(data))]
    assert len(whole) == 4
    for size in (1, 13, 64, 400):
        cut = [at for lo in range(0, len(data), size) for at, _ in read_range(pa.BufferReader(data), lo, min(len(data), lo + size))]
        assert cut == whole


def test_test_items_are_found_copied_or_edited(spark):
    draw = random.Random(2)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(6))
    item, filler = [word() for _ in range(40)], lambda n: " ".join(word() for _ in range(n))
    edited = [w if k % 9 else word() for k, w in enumerate(item)]
    docs = [(1, filler(90) + " " + " ".join(item).upper() + ". " + filler(5)), (2, filler(9) + " " + " ".join(edited)), (3, filler(300)), (4, None), (5, ""),
            (None, " ".join(item)), (6, " ".join(item[:5]) + filler(90))]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(7, " ".join(item)), (8, "of the"), (None, "x"), (9, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in find_test_items(docs, items, "doc_id", "text", "item_id", "text").collect()}
    assert set(got) == {(1, 7), (2, 7), (None, 7)} and got[1, 7] == 1.0 and 0.6 < got[2, 7] < 1.0
    assert find_test_items(docs, items.limit(0), "doc_id", "text", "item_id", "text").count() == 0


def test_test_items_are_found_when_most_sequences_are_edited(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(6))
    items = [[word() for _ in range(n)] for n in (17, 38, 56)]
    sixth = [" ".join(w if k % 6 else word() for k, w in enumerate(item, 1)) for item in items]
    widened = " ".join(w if (k + 1) % 3 else f"{w} {word()} {word()} {word()}" for k, w in enumerate(items[2]))
    docs = [*enumerate(sixth), (3, " ".join(items[1])), (4, widened)]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_test_items(docs, items, "doc_id", "text", "item_id", "text").collect()}
    assert got == {(0, 0), (1, 1), (2, 2), (3, 1), (4, 2)}


def test_lexicon_folds_disguises_and_spares_harmless_phrases(spark):
    lexicon = Lexicon({" idiot ": 4.0, " trash ": 4.0}, offset=-1.0)
    hit = lexicon.density("what an idiot")
    assert hit > 0 and {lexicon.density(t) for t in ("what an 1D10T", "what an іdіоt", "what an ídïot!")} == {hit}
    assert [lexicon.density(t) for t in (None, "", "idiotically", "take the trash can")] == [0.0] * 4
    assert lexicon.density("idiot " + "fine " * 500) < hit
    # Made-up abuse ("zorp") and made-up clean text.
    draw = random.Random(1)
    rows = [(" ".join(draw.choice("abcdefgh") * draw.randint(4, 9) for _ in range(30)) + (" zorpish" if k % 5 == 0 else ""), int(k % 5 == 0)) for k in range(300)]
    learned = learn_lexicon(spark.createDataFrame(rows, "text string, label int"))
    assert learned.terms and all(t.startswith(" zorp") for t in learned.terms)
    assert learned.score(np.array([learned.density("a zorpish text"), 0.0])).round().tolist() == [1, 0]
    assert learn_lexicon(spark.createDataFrame([], "text string, label int")).terms == {}


def test_positive_unlabelled_risk_separates():
    draw = np.random.default_rng(3)
    good, bad = draw.normal(0, 1, (900, MEASURES)), draw.normal(3, 1, (300, MEASURES))
    model = fit_positive_unlabelled(good[:450], np.r_[good[450:], bad], 0.6)
    assert (model.score(good) > 0.5).mean() > 0.95 and (model.score(bad) < 0.5).mean() > 0.95
    assert measure(None) == measure("") == [0.0] * MEASURES and len(measure("a")) == MEASURES


@pytest.mark.parametrize("job, label, least", [(document_quality, "quality", 0.9), (document_toxicity, "toxic", 0.9)])
def test_held_out_accuracy(spark, sf001, job, label, least):
    got = job(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert (got["predicted"] == got[label]).mean() >= least and got["score"].between(0, 1).all()


def test_documents_are_cut_by_one_python_step(spark):
    """Two such steps in a task would keep twice as many workers, with all they remember."""
    rows = [(1, "x" * 49 + "é", 50), (2, "x" * 49 + "è", 50)]  # made up: the letters share their first byte
    cut = corpus_pipeline.cut_repeats(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), "")
    plan = cut._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall("InArrow|InPandas|EvalPython", plan)) == 1
    assert sorted(map(tuple, cut.collect())) == [rows[0], (2, "", 0)]


def test_pipeline_stages(spark, odd_dir):
    tokenizer_path("")
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        out = f"{shared_path(spark, 'stage-test')}/rows"
        stage(spark, docs, odd_dir).write.parquet(out)
        kept = spark.read.parquet(out)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert kept.dtypes == docs.dtypes
            assert stage(spark, docs.limit(0), odd_dir).count() == 0
        docs = kept
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.7 * counts[0]
