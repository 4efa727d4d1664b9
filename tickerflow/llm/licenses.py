"""Detect licence notices in text using a word-level generalised suffix automaton.

The automaton accepts every substring of every template. Running a text through it yields the
matching statistics: for each word, the longest template substring ending at that word. Long matches
that appear in the same order in the text and in a template are chained, so detection tolerates
changed names, years or comment markers. The scan is a narrow transformation: there is no shuffle,
and only the automaton is shipped to tasks.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tickerflow.llm.batches import map_arrow_slices, offsets_to_parent_indices
from tickerflow.llm.columns import text_or_empty, with_struct_fields
from tickerflow.llm.license_notices import NOTICES, PHRASES
from tickerflow.llm.words import PUNCTUATION, Words, split_words

MIN_MATCH_WORDS = 4
MAX_GAP_WORDS = 12
MIN_COVERAGE = 0.6
# Minimum matched words per span, in addition to MIN_COVERAGE. Shorter templates must match in full.
MIN_SPAN_WORDS = 16
# Score for a text that mentions a licence by name but matches no notice.
MENTION_SCORE = 0.5

_RESULT_SCHEMA = """n_words long, n_base long, first_word long, last_word long, base_labels array<string>,
    labels array<string>, score double,
    spans array<struct<label string, start long, end long, coverage double>>"""


def scan_licenses(
    df: DataFrame,
    *,
    text: str = "text",
    phrases: Mapping[str, str] = PHRASES,
    notices: Sequence[tuple[str, str]] = NOTICES,
) -> DataFrame:
    """Scan each full text for licence mentions and notices, and add the results as columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, with only A-Z lowercased.
    Word positions are zero-based, and ``n_words`` is the word count. ``n_base`` counts occurrences
    of ``phrases``, ``first_word`` and ``last_word`` are their first and last start positions, and
    ``base_labels`` holds their labels. ``spans`` holds the word ranges that match most of one of
    the labelled ``notices``. Overlaps are resolved by best match, with ties broken by notice order.
    ``labels`` holds the distinct, sorted phrase and span labels. ``score`` is the highest span
    coverage, 0.5 if only a phrase matches, and 0 otherwise.

    Null or empty text has no words, no labels and null start positions. Rows are processed
    independently: duplicates are preserved and empty input returns no rows. Output columns
    overwrite existing columns of the same name; all other columns are preserved.
    """
    scanner = LicenseScanner(
        phrases, notices, to_arrow_type(DataType.fromDDL(_RESULT_SCHEMA))
    )
    return with_struct_fields(
        df, map_arrow_slices(text_or_empty(text), lambda: scanner.scan, _RESULT_SCHEMA)
    )


class SuffixAutomaton:
    """Generalised suffix automaton over multiple sequences (Blumer et al., 1985).

    Each state represents the substrings that share a set of end positions. ``ends`` stores those
    as (sequence index, position) pairs, and ``links`` stores the suffix links.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        state, prefixes = 0, []
        for sequence_index, sequence in enumerate(sequences):
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, sequence_index, end))
            # A sentinel token that never occurs in text prevents matches from spanning sequences.
            state = self._extend(state, -2 - sequence_index)
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for state, sequence_index, end in prefixes:
            while state:
                self.ends[state].append((sequence_index, end))
                state = self.links[state]

    def matching_statistics(self, tokens: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self.moves[state]:
                state = self.links[state]
                length = self.lengths[state]
            state = self.moves[state].get(token, 0)
            length = length + 1 if state else 0
            yield state, length

    def _extend(self, state: int, token: int) -> int:
        new_state = self._add({}, 0, self.lengths[state] + 1)
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = target = self.moves[state][token]
            if self.lengths[target] > self.lengths[state] + 1:
                clone = self._add(
                    self.moves[target], self.links[target], self.lengths[state] + 1
                )
                self.links[new_state] = self.links[target] = clone
                while state >= 0 and self.moves[state][token] == target:
                    self.moves[state][token] = clone
                    state = self.links[state]
        return new_state

    def _add(self, transitions: dict[int, int], suffix_link: int, length: int) -> int:
        self.moves.append(dict(transitions))
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.moves) - 1


class _MatchChain(NamedTuple):
    """Chained matches against one template: ``covered`` words in the text range [start, end)."""

    covered: int
    start: int
    end: int
    template_end: int


class LicenseScanner:
    """Scans Arrow string arrays with a single automaton built from all phrases and notices."""

    def __init__(
        self,
        phrases: Mapping[str, str],
        notices: Sequence[tuple[str, str]],
        result: pa.DataType,
    ):
        words = _tokenize(
            pa.array(
                [*phrases, *(notice_text for _, notice_text in notices)], pa.string()
            )
        )
        self._sizes = np.diff(words.bounds).tolist()
        if min(self._sizes, default=0) < 1:
            raise ValueError("Give at least one phrase or notice, and a word in each.")
        templates = [
            codes.tolist() for codes in np.split(words.codes, words.bounds[1:-1])
        ]
        self._labels = [*phrases.values(), *(label for label, _ in notices)]
        self._phrases = len(phrases)
        self._vocabulary = words.distinct
        self._result = result
        self._shortest = min([MIN_MATCH_WORDS, *self._sizes])
        self._automaton = automaton = SuffixAutomaton(templates)
        self._phrases_at = self._phrases_by_state(templates[: len(phrases)])
        self._needed = np.array(
            [
                min([MIN_MATCH_WORDS, *(self._sizes[p] for p in phrase_ids)])
                for phrase_ids in self._phrases_at
            ]
        )
        self._pairs = np.array(
            [
                a << 32 | b
                for a, state in automaton.moves[0].items()
                for b in automaton.moves[state]
            ]
        )

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return one scan result per text."""
        words = _tokenize(texts)
        statistics_by_row = defaultdict(list)
        for row_index, *statistic in self._long_statistics(words):
            statistics_by_row[row_index].append(statistic)
        word_counts = np.diff(words.bounds).tolist()
        reports = [
            self._report(n_words, statistics_by_row.get(row_index, []))
            for row_index, n_words in enumerate(word_counts)
        ]
        return pa.array(reports, self._result)

    def _phrases_by_state(self, phrases: list[list[int]]) -> list[list[int]]:
        """Return, for each state, the ids of phrases that are suffixes of its longest substring."""
        automaton = self._automaton
        phrase_ids_by_state = [[] for _ in automaton.moves]
        for phrase_id, phrase in enumerate(phrases):
            *_, (state, _) = automaton.matching_statistics(phrase)
            phrase_ids_by_state[state].append(phrase_id)
        for state in np.argsort(automaton.lengths)[1:]:
            phrase_ids_by_state[state] += phrase_ids_by_state[automaton.links[state]]
        return phrase_ids_by_state

    def _long_statistics(self, words: Words) -> list[list[int]]:
        """Return the row index, end, state and length of each match that meets the minimum length.

        A word that forms no known bigram with either neighbour cannot be part of a multi-word
        match. A vectorised prefilter drops these words, so few reach the automaton.
        """
        vocabulary_ids = (
            pc.index_in(words.distinct, self._vocabulary).fill_null(-1).to_numpy()
        )
        tokens = vocabulary_ids[words.codes].astype(np.int64)
        positions = np.flatnonzero(tokens >= 0)
        row_indices = offsets_to_parent_indices(words.bounds)[positions]
        is_bigram_end = np.zeros(len(positions) + 1, bool)
        is_bigram_end[1:-1] = (np.diff(positions) == 1) & (np.diff(row_indices) == 0)
        bigram_ends = positions[is_bigram_end[:-1]]
        is_bigram_end[is_bigram_end] = np.isin(
            tokens[bigram_ends - 1] << 32 | tokens[bigram_ends], self._pairs
        )
        is_candidate = is_bigram_end[:-1] | is_bigram_end[1:] | (self._shortest == 1)
        positions = positions[is_candidate]
        row_indices = row_indices[is_candidate]

        token_stream = np.insert(
            tokens[positions], np.flatnonzero(~is_bigram_end[:-1][is_candidate]), -1
        )
        statistics = self._automaton.matching_statistics(token_stream.tolist())
        states, lengths = (
            np.array(list(statistics), np.int64).reshape(-1, 2)[token_stream >= 0].T
        )
        matches = np.column_stack(
            [row_indices, positions + 1 - words.bounds[row_indices], states, lengths]
        )
        return matches[lengths >= self._needed[states]].tolist()

    def _report(self, n_words: int, statistics: list[list[int]]) -> tuple:
        mentions = [
            (end - self._sizes[phrase_id], self._labels[phrase_id])
            for end, state, length in statistics
            for phrase_id in self._phrases_at[state]
            if self._sizes[phrase_id] <= length
        ]
        starts = [start for start, _ in mentions]
        base_labels = {label for _, label in mentions}
        spans = self._best_spans(self._chains(statistics)) if statistics else []
        score = max(
            [MENTION_SCORE * bool(base_labels), *(coverage for *_, coverage in spans)]
        )
        labels = sorted(base_labels.union(label for label, *_ in spans))
        start_range = min(starts, default=None), max(starts, default=None)
        return (
            n_words,
            len(starts),
            *start_range,
            sorted(base_labels),
            labels,
            score,
            spans,
        )

    def _chains(self, statistics: list[list[int]]) -> dict[int, list[_MatchChain]]:
        """Return the best chain ending at each maximal match, grouped by notice."""
        automaton, matches = self._automaton, {}
        for end, state, length in statistics:
            seen = set()
            while length >= MIN_MATCH_WORDS:
                for notice_id, notice_end in set(automaton.ends[state]) - seen:
                    matches[notice_id, end - length, notice_end - length] = end
                seen.update(automaton.ends[state])
                state = automaton.links[state]
                length = automaton.lengths[state]
        chains = defaultdict(list)
        for (notice_id, start, notice_start), end in sorted(
            matches.items(), key=lambda item: item[1]
        ):
            if notice_id >= self._phrases:
                match = _MatchChain(end - start, start, end, notice_start + end - start)
                chains[notice_id].append(_extend_best_chain(match, chains[notice_id]))
        return chains

    def _best_spans(
        self, chains: dict[int, list[_MatchChain]]
    ) -> list[tuple[str, int, int, float]]:
        """Greedily select the best non-overlapping chains that meet the coverage thresholds."""
        candidates = sorted(
            (size - 2 * chain.covered, notice_id, chain)
            for notice_id, size in (
                (notice_id, self._sizes[notice_id]) for notice_id in chains
            )
            for chain in chains[notice_id]
            if chain.covered >= max(MIN_COVERAGE * size, min(MIN_SPAN_WORDS, size))
        )
        spans, used_positions = [], set()
        for _, notice_id, (n_matched, start, end, _) in candidates:
            if used_positions.isdisjoint(range(start, end)):
                used_positions.update(range(start, end))
                spans.append(
                    (
                        self._labels[notice_id],
                        start,
                        end,
                        n_matched / self._sizes[notice_id],
                    )
                )
        return sorted(spans, key=lambda span: span[1])


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), PUNCTUATION)


def _extend_best_chain(
    match: _MatchChain, previous_chains: list[_MatchChain]
) -> _MatchChain:
    """Return the highest-coverage chain: ``match`` alone or appended to a previous chain."""
    best_chain = match
    for chain in reversed(previous_chains):
        if match.start - chain.end > MAX_GAP_WORDS:
            break
        n_added = min(
            match.covered,
            match.end - chain.end,
            match.template_end - chain.template_end,
        )
        if n_added > 0:
            best_chain = max(
                best_chain,
                match._replace(covered=chain.covered + n_added, start=chain.start),
            )
    return best_chain
