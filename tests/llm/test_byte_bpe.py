import os
import random

import pytest
import tiktoken

from rigwatch.llm import byte_bpe
from rigwatch.llm.queries import RANK_FILE

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def texts():
    random.seed(2)
    parts = ["a", "é", "日本", " ", "  ", "\n", "　", "\xa0", "\x1c", "'s", "_", "--", "12", "🙂", "Und", "the", ".", "\x00"]
    made = ["".join(random.choices(parts, k=random.randrange(30))) for _ in range(3000)]
    # Two different words with equal hashes: the Thue-Morse sequence and its inverse.
    odd = ["".join("ab"[(i.bit_count() + one) % 2] for i in range(1024)) for one in (0, 1)]
    return [*made, " ".join(odd), None, "", " ", "x" * 3000, "word " * 50000]


def test_ids_equal_those_of_tiktoken_and_decode_to_the_text(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    tokens = byte_bpe.read_ranks(path)
    plain = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    ranks = byte_bpe.share_ranks(spark, path)
    rows = spark.createDataFrame([(x,) for x in texts], "text string").select("text", byte_bpe.encode("text", ranks).alias("ids"))
    found = rows.select("text", "ids", byte_bpe.decode("ids", ranks).alias("bytes"), byte_bpe.offsets("text", "ids", ranks).alias("at"),
        byte_bpe.round_trip("text", ranks).alias("both"))
    for row in found.collect():
        text = row.text or ""
        assert row.ids == plain.encode_ordinary(text)
        assert bytes(row.bytes).decode() == text
        assert (row.both.ids, row.both.bytes) == (row.ids, row.bytes)
        assert row["at"] == (plain.decode_with_offsets(row.ids)[1] if row.ids else [])
    assert rows.limit(0).count() == 0
