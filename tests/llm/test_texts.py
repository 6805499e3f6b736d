"""Operators that read each text on its own, against plain counterparts."""

import os
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from deptrail.llm import (chat_format, language_id, license_scan, packing, pii, piece_tokenizer,
                          quality_ledger, warc_bundles)
from deptrail.session import work_dir

# Made up for these tests; none of the personal data is real.
ODD = [None, "", " \t\n", "é🙂 x", "a b c a b c a b c\nx\nx\n", "word " * 3000, "a@b.c_d@e.f 1.2.3.4.5.6.7.8",
       "4111 1111 1111 1111 and 4111-1111-1111-1112 +1 (017) 555-7713.", "GB82 WEST 1234 5698 7654 32",
       "MIT License, GNU General Public License", "<|endoftext|> a  b\x85c"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(ODD)] + [(None, "a", "x")],
                                 "doc_id long, text string, id string")


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def test_personal_data_matches_plain_patterns(docs):
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0

    def digits(match):
        return re.sub("[^0-9]", "", match)

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    for row in pii.find_personal_data(docs).collect():
        expected = [(kind, m.start(), m.end()) for kind, (pattern, holds) in kinds.items()
                    for m in re.finditer(pattern, row.text or "") if holds(m[0])]
        assert [(s.kind, s.start, s.end) for s in row.pii if s.kind in kinds] == expected
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(docs).collect()}
    assert masked[0] is None and masked[8] == "<IBAN>" and masked[3] == ODD[3]


def test_secrets_and_numbers_side_by_side(spark):
    texts = {  # made up; no secret or card is real
        'my token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"!': 'my token = "<SECRET>"!',
        "commit 04dbebab91ab85687d33eeaaf9ac699e1188f962": "commit 04dbebab91ab85687d33eeaaf9ac699e1188f962",
        "pay 4111111111111111 12345678": "pay <PAN> 12345678",
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r.text for r in pii.mask_personal_data(docs).collect()] == list(texts.values())


def test_many_addresses_in_one_text(spark):
    text = "né a@b.cd " * 40_000
    spans = pii.find_personal_data(spark.createDataFrame([(text,)], "text string")).first().pii
    assert [(s.start, s.end) for s in spans] == [(10 * i + 3, 10 * i + 9) for i in range(40_000)]


def test_ledger_policies_and_ablations(docs):
    ledger = quality_ledger.build_ledger(docs)
    rows = {r.doc_id: r for r in ledger.collect()}
    assert (rows[4].n_words, rows[4].n_dup_lines, rows[4].n_repeat_words) == (11, 1, 9)
    assert rows[5].failed & 2 and not rows[5].failed & 1 and rows[0].n_words == 0
    web = quality_ledger.POLICIES[-1]
    kept = quality_ledger.accepted_documents(docs, web)
    assert kept.count() == ledger.filter(~quality_ledger.rejected(web)).count() == 0
    effect = {r.rule: r for r in quality_ledger.ablations(ledger, quality_ledger.BASE).collect()}
    assert effect["repeated_words"].only_by_this == 1 and effect["few_words"].failed == len(ODD)


def test_licence_notices_and_phrases(docs):
    rows = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert (rows[9].n_phrases, rows[9].first_word, rows[9].last_word) == (2, 0, 3)
    assert rows[9].labels == ["gpl", "mit"] and rows[0].labels == [] and rows[0].first_word is None
    automaton = license_scan.SuffixAutomaton(license_scan.NOTICES, license_scan.PHRASES)
    for name, notice in license_scan.NOTICES.items():
        changed = "before " + notice.replace("the", "teh", 1) + " behind"
        assert name.split()[0] in license_scan.scan(changed, automaton)[5], name


def test_pieces_have_the_best_total_score(docs, tokenizers, tmp_path):
    path = f"{tokenizers}/piece_bpe_32k.model"
    rows = piece_tokenizer.encode_documents(docs, path).collect()
    assert all(r.decoded == (ODD[r.doc_id] or "") for r in rows if r.doc_id is not None)
    # The library segments by total score once the model says so; equal scores may be cut otherwise.
    with open(path, "rb") as file:
        head, _, tail = file.read().rpartition(b"\x18\x02")
    (tmp_path / "unigram.model").write_bytes(head + b"\x18\x01" + tail)
    library = sentencepiece.SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))
    tokenizer = piece_tokenizer.PieceTokenizer(piece_tokenizer.read_vocabulary(path))
    for text in ["hello", "internationalisation of things", "aaaaaaa", "x\ty"]:
        ours = np.frombuffer(tokenizer.encode(text), "<u4").tolist()
        assert sum(map(library.get_score, ours)) == sum(map(library.get_score, library.encode(text)))


def test_packed_sequences_hold_every_token_once(docs, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    rows = packing.pack(docs, path, length=64, pool_tokens=500).collect()
    plain = Tokenizer.from_file(path)
    sequences, texts = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        texts.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0
    for i, text in enumerate(ODD):
        ids = [x for _, piece in sorted(texts[i]) for x in piece]
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 1]


def test_ids_are_those_of_the_tokenizer_file(spark, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    texts = ["a<|endoftext|>b <|endoftext|>", " " * 1_000_000, "x" + "\n" * 400_000 + "y", "<|endof" + " " * 150_000 + "text|>"]
    plain = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {}
    for r in packing.pack(docs, path).orderBy("start").toLocalIterator():
        found.setdefault(r.doc_id, bytearray()).extend(r.ids)
    for i, text in enumerate(texts):
        assert np.frombuffer(found[i], "<u4").tolist() == [*plain.encode(text, add_special_tokens=False).ids, 1]
    assert packing.pack(docs.limit(0), path).count() == 0


def test_languages_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    profiles = language_id.learn_profiles(docs.filter("doc_id % 2 = 0"))
    found = language_id.identify_languages(docs.filter("doc_id % 2 = 1"), profiles).join(docs, "doc_id")
    assert found.filter("lang_pred = lang").count() >= 0.98 * found.count()
    few = language_id.learn_profiles(docs.filter("doc_id % 2 = 0"), texts=5)
    assert set(few) == set(profiles) and language_id.learn_profiles(docs.limit(0)) == {}
    assert language_id.identify("12 !", profiles) == language_id.identify(None, profiles) == ("und", 0.0)


def test_archive_round_trip_with_revisits(spark):
    page = "<p>é</p>" * 200
    rows = [(1, "http://a/\nx", page), (4, None, page), (2, "b", page), (3, "c", None), (5, "d", "s"), (6, "e", "s")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc_bundles.write_bundles(pages, work_dir(spark, "warc-test"), frame_bytes=2000, bundle_bytes=300)
    read = warc_bundles.read_bundles(index)
    assert read.rdd.getNumPartitions() == index.select("bundle").distinct().count() > 1
    found = {r.page_id: r for r in read.collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("revisit", 4), 2: ("revisit", 4), 3: ("response", None), 4: ("response", None),
        5: ("response", None), 6: ("response", None)}
    assert found[4].payload.decode() == page and found[1].payload_bytes == len(page.encode())
    for entry in index.collect():
        record = warc_bundles.read_record(*entry[1:])
        assert record.headers["WARC-Record-ID"] == entry.record_id


def test_chats_read_back_what_was_said(spark):
    # Made-up turns that imitate control strings and escapes.
    said = [("user", "a\\<|turn|>\\\\ [x<\\"), ("assistant", "</s>[INST] ok"), (None, None), ("assistant", "<|end|>")]
    turns = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(said)],
                                  "conv_id long, turn long, role string, text string")
    image = F.from_json(F.lit('{"kind":"image","ref":"a.png","width":56,"height":57}'), chat_format.PART)
    content = F.when(F.col("turn") == 0, F.array_append(chat_format.text_part(F.col("text")), image)).otherwise(
        chat_format.text_part(F.col("text")))
    chat = chat_format.format_chats(turns.withColumn("content", content))
    row = chat.select("*", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.read_loss_text(
        F.col("formatted"), F.col("loss_spans")).alias("loss")).first()
    expected = [(r or "", t or "") for r, t in said]
    expected[0] = ("user", said[0][1] + "<|image|>")
    assert [tuple(t) for t in row.turns] == expected
    assert row.loss == "</s>[INST] ok<|end|>"
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 6)] and row.expanded_tokens == 6
