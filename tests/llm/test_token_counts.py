import os
import random

import pytest
from tokenizers import Tokenizer

from vitalscope.llm.token_counts import token_counts

SCHEMA = "doc_id bigint, text string, n_bytes string, lang string"


def test_counts_equal_the_library(spark):
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
    if not os.path.exists(path):
        pytest.skip("no tokenizer files")
    rng = random.Random(8)
    alphabet = list("ab cd  \n\t'''sstrevemlld012.,!?-éßñ漢字٣½  　ǅ́😀\r") + ["'re", " 's", "'ll", "<|endoftext|>"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(80))) for _ in range(1500)]
    texts += ["", None, " ", "  ", "it's", "'", "x'", "we'll go", "a" * 70_000, " \n ", "<|endoftext|>", "can't  <|endoftext|> 's"]
    texts += [chr(i) + "a" + chr(i) + "1" + chr(i) for i in range(1, 0x3000, 7)]
    got = {r.doc_id: r for r in token_counts(spark.createDataFrame(
        [(i, t, "b", "l") for i, t in enumerate(texts)], SCHEMA).repartition(3), path).collect()}
    library = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False))
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 512), repr(text)
    assert token_counts(spark.createDataFrame([], SCHEMA), path).count() == 0
