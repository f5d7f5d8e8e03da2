"""Tests for license scanning against brute-force search. Text around the licenses is synthetic."""

import itertools
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assayer.llm import license_texts
from assayer.llm.automaton import SuffixAutomaton
from assayer.llm.license_texts import PHRASES, TEMPLATES
from assayer.llm.licenses import LicenseScanner, Match, chain_matches, scan_licenses
from assayer.llm.queries import document_licenses
from tests.helpers import table
from tests.llm.corpora import collect_by_id, documents, make_random_text

SCANNER = LicenseScanner()
TOKENS = st.lists(st.integers(0, 2), max_size=14)


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_license_mentions(words: list[str]) -> list[tuple[int, str]]:
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    return [
        (i, label)
        for i, word in enumerate(words)
        for phrase, label in phrases
        if word == phrase[0] and words[i : i + len(phrase)] == phrase
    ]


def scan(*texts: str, scanner: LicenseScanner = SCANNER) -> list[tuple]:
    return list(zip(*scanner(pa.array([text.encode() for text in texts]))))


@settings(deadline=None, database=None)
@given(st.lists(TOKENS, max_size=4), st.lists(st.integers(0, 3), max_size=25))
def test_matching_statistics_return_longest_matching_suffixes(sequences, text):
    substrings = {
        tuple(s[i:j]) for s in sequences for j in range(len(s) + 1) for i in range(j)
    } | {()}
    expected = [
        max(
            end - start
            for start in range(end + 1)
            if tuple(text[start:end]) in substrings
        )
        for end in range(1, len(text) + 1)
    ]
    automaton = SuffixAutomaton(sequences)
    assert [length for _, length in automaton.matching_statistics(text)] == expected
    assert len(automaton.moves) <= 2 * sum(map(len, sequences)) + 1


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 20), st.integers(1, 6), st.integers(-4, 4)), max_size=6
    )
)
def test_best_chain_matches_brute_force(match_specs):
    matches = sorted(
        Match(start, start + size, shift) for start, size, shift in match_specs
    )

    def count_covered_words(subset):
        pairs = []
        for start, end, shift in subset:
            match_pairs = [(i, i + shift) for i in range(start, end)]
            new_pairs = [
                (a, b)
                for a, b in match_pairs
                if not pairs or a > pairs[-1][0] and b > pairs[-1][1]
            ]
            if not new_pairs or pairs and start - pairs[-1][0] - 1 > 3:
                return 0
            pairs += new_pairs
        return len(pairs)

    subsets = (
        s for n in range(len(matches) + 1) for s in itertools.combinations(matches, n)
    )
    best_coverage = max(
        (chain.covered for chain in chain_matches(matches, 3)), default=0
    )
    assert best_coverage == max(map(count_covered_words, subsets))


def test_mentions_match_brute_force_and_do_not_span_documents():
    rng = random.Random(0)
    fragments = [*PHRASES, *"CC by MIT license GNU general public the é K İ 4".split()]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice([" ", "-", "_\n", "", "\xa0"])
            for _ in range(n)
        )
        for n in rng.choices(range(12), k=2000)
    ]
    expected = [
        (len(words), find_license_mentions(words)) for words in map(words_of, texts)
    ]
    assert [result[:2] for result in scan(*texts)] == expected


@pytest.mark.parametrize(
    ("label", "text"), TEMPLATES, ids=[label for label, _ in TEMPLATES]
)
def test_distinguishes_similar_license_templates(label, text):
    ((_, _, spans),) = scan(
        f"{make_random_text(7, 0)}\n# {text.replace(chr(10), ' * ')} {make_random_text(9, 1)}"
    )
    assert spans == [(7, 7 + len(words_of(text)), label, 1.0)]


def test_detects_edited_licenses_but_not_fragments_or_reordered_text():
    words = words_of(license_texts.MIT)
    edited = " ".join(
        f"Example {i} Inc" if i % 15 == 7 else word for i, word in enumerate(words)
    )
    reordered = " ".join(
        " ".join(words[i : i + 9]) for i in range(len(words) - 9, 0, -9)
    )
    texts = f"{edited} {license_texts.APACHE} {edited}", " ".join(words[:40]), reordered
    combined_spans, fragment_spans, reordered_spans = (
        spans for _, _, spans in scan(*texts)
    )
    assert [span[2] for span in combined_spans] == [
        "mit",
        "apache-2.0",
        "mit",
    ] and fragment_spans == reordered_spans == []
    assert combined_spans[0][3] == pytest.approx(1 - len(words[7::15]) / len(words))


def test_rejects_templates_with_too_few_words():
    with pytest.raises(ValueError, match="a template 3"):
        LicenseScanner([("short", "two words")])


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    results = collect_by_id(document_licenses(spark, data_dir))
    docs_pdf = table(data_dir, "documents")
    assert len(results) == len(docs_pdf) and any(
        row.labels != row.base_labels for row in results.values()
    )
    for doc in docs_pdf.itertuples():
        words, row = words_of(doc.text), results[doc.doc_id]
        positions, labels = [*zip(*find_license_mentions(words))] or [(), ()]
        position_bounds = min(positions, default=None), max(positions, default=None)
        assert row[1:6] == (
            len(words),
            len(positions),
            *position_bounds,
            ",".join(sorted(set(labels))),
        )
        assert set(labels) <= set(row.labels.split(","))
        assert (0 < row.score <= 1) == bool(row.labels)


def test_edge_case_rows(spark):
    long_text = "of the " * 300_000 + "cc by"
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (None, "MIT license"),
        *[(4, license_texts.ISC)] * 2,
    ]
    scanned_df = scan_licenses(documents(spark, rows))
    result_df = scanned_df.select("doc_id", "labels", "score", "mentions.word")
    assert sorted(map(tuple, result_df.collect()), key=lambda row: row[0] or 0) == [
        (None, ["mit"], 0.6, [0]),
        (1, [], 0, []),
        (2, [], 0, []),
        (3, ["cc-by"], 0.6, [600_000]),
        *[(4, ["isc"], 1, [])] * 2,
    ]
    assert scan_licenses(documents(spark, [])).collect() == []
