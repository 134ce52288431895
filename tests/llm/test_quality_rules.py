import pytest

from kerbside.llm.jobs import read_documents, rule_verdicts
from kerbside.llm.quality_rules import (
    RULE_BITS,
    MINIMAL_POLICY,
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    QualityPolicy,
    ablate_rules,
    apply_policy,
    evaluate_quality_rules,
    drop_rejected,
)
from kerbside.sources.tables import read_table
from kerbside.workspace import materialize
from tests.llm.support import (
    assert_matches_sql,
    documents,
    edge_case_documents,
    physical_plan,
    random_text,
)
from tests.support.compare import assert_rows

# Synthetic texts, each constructed to fail only the named rule.
LOW_QUALITY_TEXTS = {
    "too_few_words": random_text(1, 49),
    "repeated_phrases": f"{random_text(2, 20)} " * 4,
    "many_symbols": random_text(3, 80).replace(" ", "# "),
    "few_letters": " ".join(map(str, range(1000, 1080))),
    "shouting": random_text(4, 80).upper(),
    "odd_word_length": " ".join(random_text(n, 6).replace(" ", "") for n in range(60)),
    "repeated_lines": random_text(5, 80) + "\nmenu" * 3,
    "mostly_bullets": "\n".join(f" - {random_text(n, 9)}" for n in range(9)),
    "cut_off_lines": "\n".join(f"{random_text(n, 9)}…\r" for n in range(9)),
    "too_many_words": random_text(6, 100_001),
}


def test_job_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(rule_verdicts(spark, corpus_dir), "rule_verdicts", corpus_dir)


@pytest.mark.parametrize(
    ("text", "measured"),
    [
        (None, (0, 0, 0, 0, 0)),
        ("a b c", (3, 3, 0, 0, 0)),
        ("a a a a", (4, 4, 0, 0, 4)),
        ("a b c d x a b c d y A b c", (13, 13, 0, 0, 8)),
        ("<😀>\n\n \n<😀>\n \n<😀> \n# |", (4, 12, 8, 1, 0)),
    ],
)
def test_computes_quality_metrics(spark, text, measured):
    (row,) = evaluate_quality_rules(documents(spark, [(1, text)])).collect()
    assert row[1:6] == measured


def test_each_rule_sets_its_own_bit_and_policies_differ_only_by_mask(spark):
    rows = [
        (0, random_text(0, 80)),
        *((RULE_BITS[name], LOW_QUALITY_TEXTS[name]) for name in RULES),
    ]
    rule_results = materialize(evaluate_quality_rules(documents(spark, rows)))
    assert all(row.failure_bits == row.doc_id for row in rule_results.collect())
    for policy in (MINIMAL_POLICY, STANDARD_POLICY, STRICT_POLICY):
        rejected = apply_policy(rule_results, policy).filter("NOT kept")
        assert_rows(
            rejected.select("decisive_rule", "policy_version"),
            [(name, policy.version) for name in policy.rules],
        )


def test_ablations_match_rerunning_policy_with_one_rule_toggled(spark, sample_dir):
    rule_results = materialize(
        evaluate_quality_rules(read_documents(spark, sample_dir))
    )
    rows = rule_results.collect()

    def get_accepted_word_counts(rules):
        mask = QualityPolicy(0, tuple(rules)).mask
        return [row.n_words for row in rows if not row.failure_bits & mask]

    before = get_accepted_word_counts(STANDARD_POLICY.rules)
    expected = []
    for name, bit in RULE_BITS.items():
        after = get_accepted_word_counts(set(STANDARD_POLICY.rules) ^ {name})
        failure_count = sum(bool(row.failure_bits & bit) for row in rows)
        deltas = len(after) - len(before), sum(after) - sum(before)
        expected.append((name, name in STANDARD_POLICY.rules, failure_count, *deltas))
    assert_rows(ablate_rules(rule_results), expected)
    assert {row[2:] for row in ablate_rules(rule_results.limit(0)).collect()} == {
        (0, 0, 0)
    }


def test_additional_rules_reject_low_quality_and_keep_high_quality_documents(
    spark, sample_dir
):
    labels = read_table(spark, sample_dir, "labels")
    labelled = (
        rule_verdicts(spark, sample_dir)
        .filter("NOT base_failed")
        .join(labels, "doc_id")
    )
    labelled = labelled.collect()
    high_quality_kept, low_quality_kept = (
        [row.kept for row in labelled if row.quality == label] for label in (1, 0)
    )
    assert sum(high_quality_kept) >= 0.98 * len(high_quality_kept) and sum(
        low_quality_kept
    ) <= 0.5 * len(low_quality_kept)


def test_drop_rejected_computes_metrics_once_without_udfs_and_preserves_columns(spark):
    rows = edge_case_documents()
    docs = documents(spark, rows)
    accepted = drop_rejected(docs)
    assert accepted.columns == docs.columns
    assert_rows(accepted.select("doc_id", "text"), [*rows[4:10], rows[12]])
    plan = physical_plan(accepted)
    assert (
        plan.count("sort_array") == 1 and "Python" not in plan and "Arrow" not in plan
    )
    assert drop_rejected(documents(spark, [])).count() == 0
