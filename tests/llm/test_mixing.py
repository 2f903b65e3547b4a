import random
from collections import Counter

import pytest

from curbstone.llm import queries
from curbstone.llm.mixing import mix_sources
from tests.llm.corpus import make_edge_case_rows, to_multiset, documents, split_words


def sum_allocation_by_source(allocation):
    totals = Counter()
    for row in allocation:
        totals[row.source] += row.taken
    return totals


def test_schedule_follows_weighted_fair_queuing_up_to_budget(spark, any_limits):
    rng = random.Random(0)
    rows = [(n, "w " * rng.randint(1, 9), None, rng.choice("aabc")) for n in range(600)]
    weights = {"a": 3, "b": 1}
    mix = mix_sources(documents(spark, rows), weights, budget=0.9, max_epochs=2)
    schedule = mix.schedule().orderBy("position").collect()

    scheduled_words = Counter()
    for entry in schedule:
        assert entry.position == scheduled_words.total()
        scheduled_words[entry.source] += entry.size
        assert entry.finish == scheduled_words[entry.source] / weights[entry.source]
        assert abs(scheduled_words["a"] / 3 - scheduled_words["b"]) <= 9
    assert (
        0
        <= 0.9 * sum(len(row[1].split()) for row in rows) - scheduled_words.total()
        < 9
    )
    epochs = [entry.epoch for entry in schedule if entry.source == "a"]
    assert epochs == sorted(epochs) and epochs[-1] == 1

    doc_counts = Counter(entry.doc_id for entry in schedule)
    assert (
        Counter({row.doc_id: row.repeats for row in mix.allocation().collect()})
        == doc_counts
    )
    assert (
        Counter(row.doc_id for row in mix.apply(documents(spark, rows)).collect())
        == doc_counts
    )


def test_redistributes_unused_budget_from_small_sources(spark):
    sizes = {"B": 10, "a": 60, "é": 200, None: 130}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    docs = documents(
        spark, [(n, "word", None, source) for n, source in enumerate(sources)]
    )
    allocation = mix_sources(docs, (5, 2, 1), 1.5, 2).allocation().collect()
    assert {
        (row.source, row.weight, row.source_size, row.target) for row in allocation
    } == {
        ("B", 5, 10, 20),
        ("a", 2, 60, 120),
        ("é", 1, 200, 200),
        (None, 5, 130, 260),
    }
    assert sum_allocation_by_source(allocation) == {
        "B": 20,
        "a": 120,
        "é": 200,
        None: 260,
    }


def test_schedule_depends_only_on_rows_and_seed(spark):
    rows = [(n, "some words", None, "a") for n in range(100)]

    def collect_schedule(docs, seed):
        return to_multiset(mix_sources(docs, {"a": 1}, 0.5, seed=seed).schedule())

    baseline = collect_schedule(documents(spark, rows), 0)
    assert baseline == collect_schedule(documents(spark, rows[::-1], 1), 0)
    assert baseline != collect_schedule(documents(spark, rows), 1)


def test_edge_case_rows_with_words_are_fully_allocated(awkward_docs):
    mix = mix_sources(awkward_docs, (5, 2, 1), budget=3, max_epochs=2)
    sizes = [(row[0], len(split_words(row[1]))) for row in make_edge_case_rows()]
    assert to_multiset(mix.allocation()["doc_id", "size", "taken"]) == to_multiset(
        (*s, 2 * s[1]) for s in sizes
    )
    non_blank_rows = [row for row in awkward_docs.collect() if split_words(row.text)]
    mixed = mix.apply(awkward_docs)
    assert (mixed.columns, to_multiset(mixed)) == (
        awkward_docs.columns,
        to_multiset(non_blank_rows * 2),
    )


def test_empty_input_and_null_text_get_no_allocation(spark, no_docs):
    assert mix_sources(no_docs, (5, 2, 1)).allocation().collect() == []
    (row,) = (
        mix_sources(documents(spark, [(1, None)]), (5, 2, 1)).allocation().collect()
    )
    assert row[:5] == (1, 0, 0, 0.0, 0)


@pytest.mark.parametrize("weights", [(), {}, {"a": -1}])
def test_rejects_invalid_weights(no_docs, weights):
    with pytest.raises(ValueError):
        mix_sources(no_docs, weights)


def test_job_allocation_is_within_one_document_of_each_target(spark, sample):
    allocation = queries.fair_queue_mix(spark, sample).collect()
    targets = {row.source: row.target for row in allocation}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row.size for row in allocation)
    )
    for source, total in sum_allocation_by_source(allocation).items():
        assert abs(total - targets[source]) <= max(
            r.size for r in allocation if r.source == source
        )
