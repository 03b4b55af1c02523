"""Byte-level tokens against the plain rank-by-rank algorithm of another library, and exact round trips."""

from __future__ import annotations

import base64
import hashlib
import random

import pytest
import tiktoken

from mercato.llm import byte_tokens, jobs


@pytest.fixture(scope="module")
def plain():
    with open(jobs.byte_ranks_file(), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("plain", pat_str=byte_tokens.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_those_of_the_plain_algorithm(plain):
    tokenizer, rng = byte_tokens.byte_tokenizer(jobs.byte_ranks_file()), random.Random(1)
    # U+1C8A is a letter in some Unicode versions only; U+001C is white space in some engines only.
    parts = ["a", "aa", " ", "  ", "\n", "-", "--", "don't", "é", "日本", "👍🏽", "ᲊ", "\x1c", "12", "²", "_", "ab", "ba", "....", "́"]
    texts = ["".join(rng.choices(rng.sample(parts, 5), k=rng.randint(0, 40))) for _ in range(3000)]
    for text, ids in zip(texts, tokenizer.encode(texts), strict=True):
        assert ids.tolist() == plain.encode_ordinary(text), text
        assert tokenizer.decode(ids.tolist()) == text.encode()


def test_every_byte_has_its_own_printable_character():
    assert len(set(byte_tokens.BYTE_CHARACTERS)) == 256 and all(c.isprintable() and c != " " for c in byte_tokens.BYTE_CHARACTERS)


def test_odd_rows_keep_their_columns(spark, plain):
    rows = [(1, None, "x"), (None, "naïve 👍🏽", None), (2, "", "y"), (2, "", "y"), (3, "word " * 100_000, "z")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    encoded = byte_tokens.encode_texts(documents, jobs.byte_ranks_file(), with_offsets=True)
    assert encoded.columns == ["doc_id", "text", "token_ids", "token_starts", "token_ends"]
    found = byte_tokens.decode_tokens(encoded, jobs.byte_ranks_file()).collect()
    for (doc_id, text, _), row in zip(rows, found, strict=True):
        assert (row["doc_id"], row["text"], row["token_ids"]) == (doc_id, text, plain.encode_ordinary(text or ""))
        assert bytes(row["decoded"]).decode() == (text or "")
    # Tokens that split a character both have it in their range.
    places = list(zip(found[1]["token_starts"], found[1]["token_ends"], strict=True))
    assert places[0][0] == 0 and places[-1][1] == 8 and all(a[0] <= b[0] <= a[1] for a, b in zip(places, places[1:]))
    assert found[1]["text"][places[-1][0]:places[-1][1]] == "🏽"


def test_digests(spark, plain):
    documents = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    ids = plain.encode_ordinary("one two")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = [(1, len(ids), digest(",".join(map(str, ids))), digest("one two")), (2, 0, digest(""), digest(""))]
    assert [tuple(r) for r in byte_tokens.token_digests(documents, jobs.byte_ranks_file()).collect()] == expected
    assert byte_tokens.token_digests(documents.where("false"), jobs.byte_ranks_file()).count() == 0
