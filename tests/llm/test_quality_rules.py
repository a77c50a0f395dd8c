import re
from collections import Counter
from functools import reduce
from operator import and_, or_

import duckdb

from minutebook.llm import quality_rules, queries, queries_sql
from minutebook.llm.quality_rules import POLICIES, Rule
from tests.llm.corpus import WORD_PATTERN, make_documents_df, make_edge_case_rows, prose

# Synthetic texts, each deliberately corrupted to fail exactly one rule.
FAILING_TEXT_BY_RULE = {
    Rule.FEW_WORDS: prose(1, 49),
    Rule.REPEATED_WORDS: f"{prose(2)} {prose(2)}",
    Rule.SYMBOLS: prose(3).replace(".", "##"),
    Rule.REPEATED_LINES: "\n".join([prose(4, 200), *["Again"] * 5]),
    Rule.WORD_LENGTH: " ".join(word * 4 for word in prose(5).split()),
    Rule.CAPITALS: prose(6).upper(),
    Rule.FEW_LETTERS: " ".join(f"n{1000 + n}" for n in range(60)),
    Rule.INSULTS: f"{prose(7)} Idiot!",
}


def reference_metrics(text):
    words = WORD_PATTERN.findall(text or "")
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_edge_case_metrics_match_reference(spark):
    rows = make_edge_case_rows() + list(
        enumerate(["a a a", "a a a a", "a b c x a b c", "x\n\n\nx\nx \n<😀>"])
    )
    actual = quality_rules.ledger(
        make_documents_df(spark, rows, clashing=True)
    ).collect()
    assert [row[:6] for row in actual] == [
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    ]
    assert actual[0].failure_bits == actual[1].failure_bits == Rule.FEW_WORDS


def test_each_rule_sets_its_failure_bit_and_clean_text_sets_none(spark):
    rows = [
        (0, prose(0, 50)),
        *((int(rule), text) for rule, text in FAILING_TEXT_BY_RULE.items()),
    ]
    actual = quality_rules.ledger(make_documents_df(spark, rows)).collect()
    assert [row.failure_bits for row in actual] == [0, *Rule]


def test_policies_filter_different_rows_and_preserve_columns(spark):
    documents_df = make_documents_df(
        spark,
        [(int(rule), text) for rule, text in FAILING_TEXT_BY_RULE.items()],
        clashing=True,
    )
    filtered_dfs = {
        version: quality_rules.filter_by_policy(documents_df, policy)
        for version, policy in POLICIES.items()
    }
    assert filtered_dfs[2].columns == documents_df.columns
    assert [row.doc_id for row in filtered_dfs[2].collect()] == [Rule.INSULTS]
    assert (filtered_dfs[1].count(), filtered_dfs[3].count()) == (6, 0)


def test_ablations_match_each_policy_with_rule_disabled(spark):
    bitmasks = [0, 0, 1, 1, 3, 4, 4, 36, 128, 130]
    failure_bits_df = spark.createDataFrame(
        [(bits,) for bits in bitmasks], "failure_bits long"
    )
    actual = quality_rules.compute_ablations(failure_bits_df).collect()
    assert len(actual) == len(POLICIES) * len(Rule)
    for row in actual:
        rule, enforced = Rule[row.rule.upper()], POLICIES[row.version].enforced
        failed = [bits for bits in bitmasks if bits & rule]
        pass_count = sum(not bits & enforced for bits in bitmasks)
        ablated_pass_count = sum(not bits & enforced & ~rule for bits in bitmasks)
        bit_aggregates = (
            (reduce(and_, failed), reduce(or_, failed)) if failed else (None, None)
        )
        assert row[2:] == (
            len(failed),
            ablated_pass_count - pass_count,
            pass_count,
            *bit_aggregates,
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        quality_rules.compute_ablations(
            quality_rules.ledger(make_documents_df(spark, []))
        ).count()
        == 0
    )


def test_filter_computes_metrics_once_without_python_udfs_or_shuffle(
    spark, corpus_dir, capsys
):
    quality_rules.filter_by_policy(
        queries.table(spark, corpus_dir, "documents")
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("xxhash64") == 1 and not re.search("Exchange|Python|Arrow", plan)


def test_rejects_low_quality_and_keeps_clean_sample_documents(spark, corpus_dir):
    results_df = queries.quality_verdicts(spark, corpus_dir)
    for table_name in ("labels", "documents"):
        results_df = results_df.join(
            queries.table(spark, corpus_dir, table_name), "doc_id"
        )
    for row in results_df.collect():
        assert row[1:6] == reference_metrics(row.text)
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (row.quality == 1 and not row.base_failed)


def test_quality_verdicts_match_reference_sql(spark, corpus_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
        sql_result = conn.sql(queries_sql.QUALITY_VERDICTS)
        expected_columns = sql_result.columns
        expected_rows = sorted(sql_result.fetchall())
    results_df = queries.quality_verdicts(spark, corpus_dir)
    assert (results_df.columns, sorted(results_df.collect())) == (
        expected_columns,
        expected_rows,
    )
