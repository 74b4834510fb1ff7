"""Scores are compared with counting n-grams document by document."""

import math
import os
from collections import Counter

import pytest

from probestats.llm.language_model import backoff_scores
from tests.llm.test_sequence_packing import ODD


def plain_scores(ids, order, backoff):
    def grams(x):
        return Counter(tuple(x[i:i + n]) for n in range(1, order + 1) for i in range(len(x) - n + 1))

    total, scores = sum((grams(x) for x in ids), Counter()), []
    for x in ids:
        rest, score = total - grams(x), 0.0
        words = max(1, sum(map(len, ids)) - len(x))
        for i in range(len(x)):
            longest = min(order, i + 1)
            for n in range(longest, 0, -1):
                gram = tuple(x[i - n + 1:i + 1])
                if rest[gram]:
                    score += math.log(backoff) * (longest - n) + math.log(rest[gram] / (rest[gram[:-1]] if n > 1 else words))
                    break
            else:
                score += math.log(backoff) * longest + math.log(1 / words)
        scores.append(score)
    return scores


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores(spark, order):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    texts = [*ODD, "the cat sat on the mat", "the cat sat on the hat", "the cat sat on the hat", "on the mat the cat sat", "zq " * 3000]
    docs = spark.createDataFrame([(i if i % 6 else None, t, i) for i, t in enumerate(texts)], "doc_id long, text string, chunk int")
    got = backoff_scores(docs.repartition(3), path, order, chunk_tokens=30).collect()
    ids = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    want = [(i if i % 6 else None, len(x), round(s, 6)) for i, (x, s) in enumerate(zip(ids, plain_scores(ids, order, 0.4)))]
    assert sorted(((r.doc_id, r.n_tokens, round(r.log_score, 6) + 0.0) for r in got), key=str) == sorted(want, key=str)
    assert all((r.mean_log_score is None) == (r.n_tokens == 0) for r in got)


def test_no_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert backoff_scores(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []
