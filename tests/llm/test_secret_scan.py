"""All credentials in these tests are synthetic."""

import hashlib
import random
import re
import string
import time

import numpy as np
import pytest
from pyspark.sql.functions import btrim, lit, regexp_replace

from kerbside.llm import char_network
from kerbside.llm.jobs import secret_spans
from kerbside.llm.secret_patterns import LEARNED, Finding, find_candidates
from tests.llm.support import assert_gradients, read_stored_documents
from tests.support.compare import assert_rows

RANDOM_TOKEN = "".join(
    random.Random(1).choices(string.ascii_letters + string.digits, k=40)
)
HEX = "0123456789abcdef" * 2
ASSIGNMENT = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
RULES = [
    ("assign", ASSIGNMENT, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def base_matches(text, whole=False):
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_job_reports_all_base_matches_without_flagging_prose(spark, corpus_dir):
    expected = []
    for doc_id, text in read_stored_documents(corpus_dir):
        spans = base_matches(text, whole=True)
        counts = (
            [span[0] for span in spans].count(kind)
            for kind in ("assign", "access", "hex")
        )
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    result = secret_spans(spark, corpus_dir)
    base_spans = btrim(regexp_replace("spans", f",?{LEARNED}:[0-9:]+", ""), lit(","))
    assert_rows(result.withColumn("spans", base_spans), expected)
    texts = dict(read_stored_documents(corpus_dir))
    for row in result.collect():
        for start, end in re.findall(rf"{LEARNED}:(\d+):(\d+)", row.spans):
            assert re.fullmatch(
                "[0-9A-F]{40}", texts[row.doc_id][int(start) : int(end)]
            )


@pytest.mark.parametrize(
    "text",
    [
        f'é😀 TOKEN = "{HEX}" ApiKey:abcdef passwd=abcde',
        "secret=token=abcdef token=token abcdefg token=token : abcdefg ſecret=abcdefg",
        f"AKIA{'A' * 15} xAKIA{'1' * 30} password': 'AKIA{'B' * 16} {HEX[:23]} G{HEX[:24]}G",
    ],
)
def test_base_matches_are_leftmost_and_ordered_by_start_then_kind(text):
    assert [
        span for span in find_candidates(text) if span.kind != LEARNED
    ] == base_matches(text)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = char_network.init_weights()
    weights = {name: w + rng.normal(0, 0.01, w.shape) for name, w in weights.items()}
    codes, _ = char_network.encode_windows(
        [Finding("key = ", RANDOM_TOKEN * 2, " é"), Finding("", "plain", "")]
    )
    labels = np.array([1, 1, 0])

    def loss():
        logits = char_network.CharForwardPass(weights, codes).logits
        return (np.logaddexp(0, logits) - labels * logits).mean()

    assert_gradients(
        weights, char_network.CharForwardPass(weights, codes).gradients(labels), loss
    )


def test_scans_long_run_of_dots_in_linear_time():
    dots = "." * 200_000
    start_time = time.process_time()
    candidates = find_candidates(f"{dots} {RANDOM_TOKEN}{dots}")
    assert candidates == [(LEARNED, len(dots) + 1, len(dots) + 1 + len(RANDOM_TOKEN))]
    assert time.process_time() - start_time < 5
