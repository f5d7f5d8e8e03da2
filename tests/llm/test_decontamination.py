"""Tests for detecting benchmark contamination in documents. All questions are synthetic."""

import random
import re
from collections import defaultdict

import numpy as np

from assayer.llm import templates
from assayer.llm.decontamination import drop_contaminated, find_contamination
from assayer.llm.queries import benchmark_leaks
from assayer.llm.templates import NAME, NUMBER, PRONOUN, UNIT, WORD, Canonicaliser
from assayer.runtime import literal_table
from tests.helpers import table, collect_sorted_tuples
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_random_text,
    add_conflicting_columns,
)

QUESTION_TEMPLATE = (
    "{0} drives {2} to visit {1} and stays for {3}. On the way back {4} takes a detour that"
    " {5} suggested, which is twice as long. How far does {0} drive in total?"
)
ITEM = QUESTION_TEMPLATE.format("Ann", "Bob", "12 km", "two days", "Ann", "Bob")
SHORT_ITEM = "name the longest river that crosses the équator twice"
ITEMS = [(1, ITEM), (1, ITEM), (2, SHORT_ITEM), (3, "too short"), (4, None), (5, "")]


def benchmark(spark, rows=ITEMS):
    return add_conflicting_columns(
        literal_table(spark, rows, "item_id bigint, text string")
    )


def test_numbers_names_units_and_pronouns_become_slots():
    _, typed_tokens = Canonicaliser().read(
        ["If Mary Ann pays $3.50 for twenty five kg, is her m so?"]
    )
    assert typed_tokens.types.tolist()[:8] == [
        WORD,
        NAME,
        WORD,
        UNIT,
        NUMBER,
        WORD,
        NUMBER,
        UNIT,
    ]
    assert typed_tokens.types.tolist()[8:] == [WORD, PRONOUN, UNIT, WORD]


def test_canonicalisation_is_independent_of_block_size(monkeypatch):
    texts = [ITEM * 3, "", "a b", "Mary Ann Lee " * 9, "x" * 50]
    expected = Canonicaliser().read(texts)
    monkeypatch.setattr(templates, "BLOCK_CHARS", 10)
    np.testing.assert_equal(Canonicaliser().read(texts), expected)


WORD_PROBLEM_TEMPLATES = [
    "{a} buys {x} {u} of {thing} and {he} uses {y} {u}. How many {u} does {he} have left?",
    "A tank holds {x} {u} and leaks for {y} {v}. How many {u} are lost per {w}?",
    "{a} gives {b} {x} {u} of {his} {thing}. What share is that if {a} started with {y} {u}?",
    "It takes {a} {x} {v} to carry {y} {u} of {thing}. How many {v} would {he} need for {z} {u}?",
    "If {a} is {x} {v} older than {b}, how old will {he} be when {b} turns {y}?",
    "The price of {x} {u} of {thing} rose from ${y} to ${z}. By what share did it rise per {w}?",
]


def make_question(template: str, seed: int) -> str:
    rng = random.Random(f"{template}{seed}")
    values = dict(
        zip("ab", rng.sample(["Tom", "Mary", "Li Wei", "Omar", "Ines", "Jo Ann"], 2))
    )
    values |= zip(
        "xyz", rng.sample([*range(2, 90), "twenty five", "seven", "3.5", "1,200"], 3)
    )
    values |= zip(("he", "his"), rng.choice([("he", "his"), ("she", "her")]))
    values |= zip(
        "vw", rng.choice([("hours", "hour"), ("days", "day"), ("weeks", "week")])
    )
    units = ["liters", "gallons", "kg", "pounds"]
    materials = ["milk", "sand", "paint", "rice"]
    return template.format(u=rng.choice(units), thing=rng.choice(materials), **values)


def matches_template(item: str, text: str) -> bool:
    """Match the item against the text at every offset, as a reference for ``find_contamination``."""
    typed_sequences = (Canonicaliser().read([raw_text])[1] for raw_text in (item, text))
    item_tokens, doc_tokens = (
        [*zip(sequence.types, sequence.values)] for sequence in typed_sequences
    )
    masked_item, masked_doc = (
        [kind or value for kind, value in tokens]
        for tokens in (item_tokens, doc_tokens)
    )
    covered_by_offset = defaultdict(set)
    for i in range(len(item_tokens) - 3):
        for j in range(len(doc_tokens) - 3):
            has_word = any(kind == WORD for kind, _ in item_tokens[i : i + 4])
            if has_word and masked_item[i : i + 4] == masked_doc[j : j + 4]:
                covered_by_offset[j - i] |= {*range(i, i + 4)}

    def is_consistent(offset: int, kinds: tuple) -> bool:
        pairs = {
            (item_tokens[i], doc_tokens[i + offset])
            for i in covered_by_offset[offset]
            if item_tokens[i][0] in kinds
        }
        return all(len(set(side)) >= 0.75 * len(pairs) for side in zip(*pairs))

    return any(
        is_consistent(offset, (NAME,)) and is_consistent(offset, (NUMBER, NAME, UNIT))
        for offset, positions in covered_by_offset.items()
        if len(positions) >= min(13, 0.7 * len(item_tokens))
    )


def test_detection_of_injected_questions_matches_brute_force(spark):
    items = [make_question(template, 0) for template in WORD_PROBLEM_TEMPLATES]
    rng = random.Random(0)
    injected = [make_question(WORD_PROBLEM_TEMPLATES[n % 6], n) for n in range(6, 246)]
    shuffled = [
        " ".join(rng.sample(text.split(), len(text.split()))) for text in injected
    ]
    fragments = [
        " ".join(text.split()[n % 12 :][:7]) for n, text in enumerate(injected)
    ]
    texts = [
        f"{make_random_text(9, n)}. {t} {make_random_text(9, -n)}"
        for n, t in enumerate(injected + shuffled + fragments)
    ]
    docs_df = documents(spark, enumerate(texts))
    results = find_contamination(docs_df, benchmark(spark, enumerate(items)))
    results = [row for _, row in sorted(collect_by_id(results).items())]
    assert np.mean([n % 6 in results[n].item_ids for n in range(240)]) >= 0.95
    assert not any(row.contaminated for row in results[240:])
    for row, text in list(zip(results, texts))[::5]:
        expected = {
            item_id
            for item_id, item in enumerate(items)
            if matches_template(item, text)
        }
        assert {match.item_id for match in row.matches} == expected


def test_short_items_require_full_match_and_are_flagged_weak(spark):
    texts = [
        "so convert 5 km to miles now",
        "convert 7 kg to pounds",
        "convert 5 km",
        "41",
        "42",
    ]
    benchmark_df = benchmark(spark, [(1, "convert 5 km to miles."), (2, "42")])
    result_df = find_contamination(documents(spark, enumerate(texts)), benchmark_df)
    assert collect_sorted_tuples(
        result_df.select("doc_id", "contaminated", "matches.weak")
    ) == [
        (0, True, [True]),
        (1, False, [True]),
        (2, False, []),
        (3, False, []),
        (4, True, [True]),
    ]


def test_query_matches_13_gram_overlap(spark, data_root):
    def extract_ngrams(text: str) -> set:
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    data_dir = data_root / "sf0.01"
    ngrams_by_item = {
        item.item_id: extract_ngrams(item.text)
        for item in table(data_dir, "benchmark").itertuples()
    }
    expected = [
        (
            doc.doc_id,
            sorted(
                item_id
                for item_id, item_ngrams in ngrams_by_item.items()
                if item_ngrams & doc_ngrams
            ),
        )
        for doc in table(data_dir, "documents").itertuples()
        for doc_ngrams in [extract_ngrams(doc.text)]
    ]
    assert any(item_ids for _, item_ids in expected)
    result_df = benchmark_leaks(spark, str(data_dir)).select("doc_id", "item_ids")
    assert collect_sorted_tuples(result_df) == sorted(expected)


def test_reparameterised_items_require_consistent_substitutions(spark, either_size):
    consistent_text = QUESTION_TEMPLATE.format(
        "Mary Lou", "Ken", "7.5 miles", "3 weeks", "Mary Lou", "Ken"
    )
    inconsistent_text = QUESTION_TEMPLATE.format(
        "Eve", "Ken", "7 miles", "3 weeks", "Ken", "Eve"
    )
    rows = [(1, f"é {ITEM} more"), (2, f"{make_random_text(30, 1)}. {consistent_text}")]
    rows += [(3, inconsistent_text), (4, ITEM.upper())]
    results = collect_by_id(
        find_contamination(documents(spark, rows), benchmark(spark))
    )
    assert [tuple(match) for match in results[1].matches] == [
        (2, len(ITEM) + 1, 1, False, False)
    ]
    assert [match.reparameterised for match in results[2].matches] == [True]
    assert [results[doc_id].contaminated for doc_id in (3, 4)] == [False, True]


def test_edge_case_rows(spark):
    words = SHORT_ITEM.split()
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, "too short"),
            (4, " ".join(words[:4])),
            (5, " ".join(words[4:])),
        ],
        *[
            (6, "clean"),
            (6, "clean"),
            (6, SHORT_ITEM.upper()),
            (None, ITEM),
            (None, "?!"),
        ],
        (7, f"{make_random_text(300_000, 1)} {SHORT_ITEM}"),
    ]
    docs_df = documents(spark, rows)
    clean_df = drop_contaminated(docs_df, benchmark(spark))
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_tuples(clean_df.select("doc_id", "text")) == [
        (None, "?!"),
        *rows[:2],
        *rows[3:7],
    ]


def test_empty_tables(spark):
    assert (
        drop_contaminated(documents(spark, [(1, ITEM)]), benchmark(spark, [])).count()
        == 1
    )
    assert find_contamination(documents(spark, []), benchmark(spark)).count() == 0
