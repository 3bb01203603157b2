import random

import pytest

from spendlens.llm import mixing
from tests.llm.helpers import docs, table


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Share out by weight, hold sources at their bound, share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    left, free, target = share * sum(sizes.values()), set(order), {}
    while free:
        level = left / sum(weight[s] for s in free)
        above = {s for s in free if weight[s] * level > most * sizes[s]}
        if not above:
            return target | {s: weight[s] * level for s in free}
        target |= {s: most * sizes[s] for s in above}
        left -= sum(target[s] for s in above)
        free -= above
    return target


@pytest.mark.parametrize("range_rows", [5_000, 7])
def test_targets_and_budgets(spark, range_rows):
    rng = random.Random(3)
    rows = [(i, " ".join("x" * rng.randrange(0, 40)), rng.choice(["a", "a", "a", "b", "é", "Z", None])) for i in range(400)]
    rows += [(400, None, "a"), (401, "", "empty"), (402, " \n", "empty"), (403, "y " * 5000, "b")]
    out = table(mixing.mix(docs(spark, rows), range_rows=range_rows))
    assert len(out) == len(rows)
    sizes = {}
    for i, text, source in rows:
        assert out[i].size == len((text or "").split())
        sizes[source] = sizes.get(source, 0) + out[i].size
    targets = plain_targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    for i, _, source in rows:
        assert out[i].source_size == sizes[source]
        assert out[i].target == pytest.approx(targets[source])
        assert 0 <= out[i].taken <= 2 * out[i].size
        taken[source] += out[i].taken
    assert taken == {s: round(t) for s, t in targets.items()}
    again = table(mixing.mix(docs(spark, rows[::-1]).repartition(5), range_rows=range_rows))
    assert {i: r.taken for i, r in again.items()} == {i: r.taken for i, r in out.items()}


def test_mixed_documents_repeat_and_cut(spark):
    rows = docs(spark, [(i, f"a{i}\n b{i} c{i} d{i}", s) for i, s in enumerate("xxxyyyzzz")])
    plan = table(mixing.mix(rows))
    words = dict.fromkeys(plan, 0)
    mixed = mixing.mixed_documents(rows.withColumn("size", rows["lang"]))
    assert mixed.columns == [*rows.columns, "size"]
    for r in mixed.collect():
        words[r.doc_id] += len(r.text.split())
    assert words == {i: r.taken for i, r in plan.items()}
    assert mixing.mix(rows.limit(0)).count() == 0
    assert mixing.mixed_documents(rows.limit(0)).count() == 0
