"""Detect licences in documents by name or by fuzzy matching of the licence text.

All templates and names share one suffix automaton, which is serialised with the tasks. Each text is
scanned in a single pass. Sufficiently long matches are then chained, in both text and template
order, into spans that cover a template. No shuffle is required.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from assayer.llm.automaton import SuffixAutomaton
from assayer.llm.corpus import doc_id, map_texts, text_bytes, text_hash
from assayer.llm.license_texts import PHRASES, TEMPLATES

MAX_TEMPLATE_WORDS = 2_000_000
SPACE = ord(" ")
# Lowercases A-Z and maps non-alphanumeric ASCII bytes to spaces.
NORMALISATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else SPACE for b in range(256)
).lower()
FINDINGS_SCHEMA = (
    "n_words bigint, mentions array<struct<word: bigint, label: string>>,"
    " spans array<struct<start: bigint, end: bigint, label: string, coverage: double>>"
)


class Match(NamedTuple):
    """An exact match of text words ``start`` to ``end`` at template offset ``start + shift``."""

    start: int
    end: int
    shift: int


class MatchChain(NamedTuple):
    """A chain of matches from word ``start`` through match ``last``, covering ``covered`` words."""

    covered: int
    start: int
    last: Match


def split_words(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words, and each text's start offset plus a final end offset."""
    data = np.frombuffer(
        b" ".join([b"", *texts, b""]).translate(NORMALISATION_TABLE), np.uint8
    )
    is_word = data != SPACE
    boundaries = np.flatnonzero(is_word[1:] != is_word[:-1])
    offsets = np.append(0, np.cumsum(boundaries[1::2] - boundaries[::2]))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[is_word])]
    words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return words, np.searchsorted(
        boundaries[::2], np.cumsum([0, *(len(text) + 1 for text in texts)])
    )


def chain_matches(matches: Sequence[Match], max_gap: int) -> Iterator[MatchChain]:
    """For each match against one template, yield the highest-coverage chain that ends with it.

    A chain advances in both text and template, and skips at most ``max_gap`` words of the text
    at a time. If two matches overlap on either side, the shared words are counted once.
    """
    active_chains: list[MatchChain] = []
    for match in sorted(matches):
        active_chains = [
            chain for chain in active_chains if chain.last.end + max_gap >= match.start
        ]
        best = MatchChain(match.end - match.start, match.start, match)
        for covered, start, last in active_chains:
            n_added = match.end - max(
                match.start, last.end, last.end + last.shift - match.shift
            )
            if n_added > 0:
                best = max(best, MatchChain(covered + n_added, start, match))
        active_chains.append(best)
        yield best


class LicenseScanner:
    """Finds exact matches of ``phrases`` and fuzzy matches of ``(label, text)`` ``templates``.

    A match has at least ``min_match`` words. A template is detected when a chain covers at least a
    ``min_coverage`` fraction of it and ``min_words`` words. Shorter templates must match in full.
    """

    def __init__(
        self,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        phrases: Mapping[str, str] = PHRASES,
        *,
        min_match: int = 3,
        max_gap: int = 20,
        min_coverage: float = 0.6,
        min_words: int = 20,
    ):
        self.min_match = min_match
        self.max_gap = max_gap
        self.min_coverage = min_coverage
        texts = [*(text for _, text in templates), *phrases]
        words, offsets = split_words([text.encode() for text in texts])
        if len(words) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"expected at most {MAX_TEMPLATE_WORDS} words of templates"
            )
        encoded = words.dictionary_encode()
        sequences = [
            encoded.indices[start:end].to_pylist() for start, end in pairwise(offsets)
        ]
        template_tokens = sequences[: len(templates)]
        phrase_tokens = sequences[len(templates) :]
        if not all(phrase_tokens) or any(
            len(tokens) < min_match for tokens in template_tokens
        ):
            raise ValueError(f"a phrase needs a word, and a template {min_match}")

        self._vocabulary = encoded.dictionary
        self._automaton = SuffixAutomaton(sequences)
        self._labels = [label for label, _ in templates]
        self._sizes = [*map(len, template_tokens)]
        self._needed = [
            min(size, max(min_words, min_coverage * size)) for size in self._sizes
        ]
        self._shortest = min([min_match, *map(len, phrase_tokens)])
        # Keyed by automaton state: the (length, label) of each phrase it represents, and the
        # (template, end offset) of each occurrence of its ``min_match``-word n-gram.
        self._names = defaultdict(list)
        self._places = defaultdict(list)
        for tokens, label in zip(phrase_tokens, phrases.values()):
            self._names[self._state_of(tokens)].append((len(tokens), label))
        for template, tokens in enumerate(template_tokens):
            for end in range(min_match, len(tokens) + 1):
                self._places[self._state_of(tokens[end - min_match : end])].append(
                    (template, end)
                )
        output_states = {*self._names, *self._places}
        self._marked_suffixes = [
            [
                suffix
                for suffix in self._automaton.suffixes(state)
                if suffix in output_states
            ]
            for state in range(len(self._automaton.moves))
        ]

    def _state_of(self, tokens: Sequence[int]) -> int:
        return [*self._automaton.matching_statistics(tokens)][-1][0]

    def _stream(
        self, tokens: np.ndarray, runs: Sequence[tuple[int, int]]
    ) -> tuple[list, dict]:
        """Scan a text's token runs and return phrase mentions and maximal matches per template."""
        mentions = []
        matches = defaultdict(list)
        active = {}
        for run_start, run_end in runs:
            statistics = self._automaton.matching_statistics(
                [*tokens[run_start:run_end].tolist(), -1]
            )
            for end, (state, length) in enumerate(statistics, start=run_start + 1):
                previous, active = active, {}
                for suffix in self._marked_suffixes[state]:
                    phrases = self._names.get(suffix, ())
                    mentions += [
                        (end - size, label) for size, label in phrases if size <= length
                    ]
                    for template, template_end in self._places.get(suffix, ()) * (
                        length >= self.min_match
                    ):
                        diagonal = template, template_end - end
                        active[diagonal] = previous.pop(diagonal, end - self.min_match)
                for (template, shift), start in previous.items():
                    matches[template].append(Match(start, end - 1, shift))
        return sorted(mentions), matches

    def _spans(
        self, matches: Mapping[int, Sequence[Match]], n_words: int
    ) -> list[tuple]:
        """Return spans with enough coverage, resolving overlaps by matched words, then coverage."""
        candidates = [
            (
                -covered,
                -covered / self._sizes[template],
                start,
                last.end,
                self._labels[template],
            )
            for template, template_matches in matches.items()
            for covered, start, last in chain_matches(template_matches, self.max_gap)
            if covered >= self._needed[template]
        ]
        spans, is_assigned = [], np.zeros(n_words, bool)
        for _, neg_coverage, start, end, label in sorted(candidates):
            if not is_assigned[start:end].any():
                is_assigned[start:end] = True
                spans.append((start, end, label, -neg_coverage))
        return sorted(spans)

    def __call__(self, texts: pa.Array) -> list:
        """Return the ``FINDINGS_SCHEMA`` columns for a batch of texts given as bytes."""
        words, offsets = split_words(texts.to_pylist())
        tokens = pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()
        # An out-of-vocabulary word resets the automaton, so only scan runs of known words.
        boundaries = np.union1d(np.flatnonzero(np.diff(tokens >= 0)) + 1, offsets)
        starts, ends = boundaries[:-1], boundaries[1:]
        is_candidate = (tokens[starts] >= 0) & (ends - starts >= self._shortest)
        text_indices = np.searchsorted(offsets, starts[is_candidate], "right") - 1
        runs_by_text = defaultdict(list)
        for i, run in zip(
            text_indices,
            np.stack([starts, ends], 1)[is_candidate] - offsets[text_indices, None],
        ):
            runs_by_text[i].append(run.tolist())

        mentions = [[]] * len(texts)
        spans = [[]] * len(texts)
        for i, runs in runs_by_text.items():
            mentions[i], matches = self._stream(
                tokens[offsets[i] : offsets[i + 1]], runs
            )
            spans[i] = self._spans(matches, offsets[i + 1] - offsets[i])
        return [np.diff(offsets), mentions, spans]


def scan_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """Detect licences in the full text of each document.

    Words are runs of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased, and are
    indexed from 0. Returns one row per input row: ``doc_id``, ``text_hash``, ``n_words``, all
    phrase ``mentions`` with their starting ``word``, the ``spans`` that cover a template, the
    sorted ``labels`` of both, and a ``score``. The score is the highest span coverage, the
    scanner's ``min_coverage`` if there are only mentions, or 0 if nothing is detected.

    Null and empty texts have no words. Very long texts are loaded in full, using about 20 bytes of
    memory per input byte. Ties between overlapping spans are broken by position, then by label.
    Duplicate rows get the same result, other columns are ignored, and empty input returns no rows.
    """
    scanner = scanner or LicenseScanner()
    findings = map_texts(
        docs.select(doc_id(), text_hash(), text_bytes()), scanner, FINDINGS_SCHEMA
    )
    mention_score_sql = f"if(size(mentions) > 0, {scanner.min_coverage}D, 0D)"
    return findings.selectExpr(
        "*",
        "sort_array(array_union(mentions.label, spans.label)) as labels",
        f"coalesce(array_max(spans.coverage), {mention_score_sql}) as score",
    )
