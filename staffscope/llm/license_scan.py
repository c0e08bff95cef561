"""Detect license notices by matching templates against tokenized text.

The template markup is based on the SPDX License List. `<<beginOptional>>...<<endOptional>>` marks an optional section
and can be nested. `<<var;name="holder";words="1-12">>` is a wildcard matching one to twelve words. All other text is
mandatory and must match word for word. Words are runs of ASCII letters, digits and non-ASCII characters, and matching
is ASCII case-insensitive.

Each template compiles to an acyclic nondeterministic finite automaton (NFA) whose edges consume either a literal word
or a bounded number of arbitrary words. Matching is vectorized: all partial matches in a batch advance together, one
state at a time.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.llm.batches import map_texts
from staffscope.llm.license_templates import NOTICES
from staffscope.llm.ragged import find_runs, to_lists, to_structs
from staffscope.llm.words import NON_ALPHANUMERIC_BYTES, split_words

_MATCH_SCHEMA = "struct<label: string, template: int, first_word: bigint, n_words: bigint, score: double>"
_VARIABLE = re.compile(r'var(?:;\w+="[^"]*")*?;words="(\d+)-(\d+)"(?:;\w+="[^"]*")*')


@dataclass(frozen=True)
class Template:
    """A license notice template and the `label` assigned to texts that match it."""

    label: str
    markup: str


STANDARD_TEMPLATES = tuple(
    Template(label, markup) for label, notices in NOTICES.items() for markup in notices
)


def scan_licenses(
    docs: DataFrame, templates: Iterable[Template] = STANDARD_TEMPLATES
) -> DataFrame:
    """Scan each document for license notices and add these columns, replacing any with the same name:

    - `n_words`: the word count; 0 for null or empty text.
    - `matches`: the most complete match for each template and each position where its mandatory text ends. The fields
      are `label`, `template` (index into `templates`), `first_word` (zero-based), `n_words` and `score` (the fraction
      of the template's literal words that matched, including optional ones). Matches may overlap and are sorted by
      `first_word`.
    - `labels`: the sorted distinct labels of the matches.
    - `score`: the highest match score, or 0 if there are no matches.

    Each text is scanned independently and in full, using tens of times its size in memory. Empty input returns no rows.
    """
    result = map_texts(
        "text",
        _Scanner(list(templates)),
        f"struct<n_words: bigint, matches: array<{_MATCH_SCHEMA}>>",
    )
    return docs.withColumns(
        {
            "n_words": result["n_words"],
            "matches": result["matches"],
            "labels": F.sort_array(F.array_distinct(result["matches"]["label"])),
            "score": F.coalesce(F.array_max(result["matches"]["score"]), F.lit(0.0)),
        }
    )


class _Edge(NamedTuple):
    """A transition to state `target` that consumes `token`, or `least` to `most` arbitrary words if `token` is None."""

    target: int
    token: int | None = None
    mandatory: bool = False
    least: int = 0
    most: int = 0


class _PartialMatches(NamedTuple):
    """In-progress matches, stored as parallel arrays.

    The fields are the index of the first word, the index of the next word, the end offset of the text, the number of
    literal words matched so far, and the index of the last mandatory word matched.
    """

    first: np.ndarray
    position: np.ndarray
    limit: np.ndarray
    fixed_words: np.ndarray
    last_mandatory: np.ndarray

    @property
    def place(self) -> np.ndarray:
        """A position key that distinguishes the end of one text from the start of the next."""
        return 2 * self.position - (self.position == self.limit)

    def pick(self, selector: np.ndarray) -> _PartialMatches:
        return _PartialMatches(*(field[selector] for field in self))


class _Automaton:
    """The NFA for one template. States are numbered in topological order, so every edge leads to a higher state."""

    def __init__(self, markup: str, tokens: dict[str, int]):
        self.edges: list[list[_Edge]] = []
        optional_stack: list[int] = []
        for i, part in enumerate(re.split(r"<<(.*?)>>", markup, flags=re.DOTALL)):
            if i % 2 == 0:
                words = split_words(pa.array([part]), NON_ALPHANUMERIC_BYTES)
                for word in words.vocabulary.take(words.codes).to_pylist():
                    self._append(
                        token=tokens.setdefault(word, len(tokens)),
                        mandatory=not optional_stack,
                    )
            elif part == "beginOptional":
                optional_stack.append(len(self.edges))
                self._append()
            elif part == "endOptional" and optional_stack:
                self.edges[optional_stack.pop()].append(_Edge(len(self.edges)))
            elif (var_match := _VARIABLE.fullmatch(part)) and int(var_match[1]) <= int(
                var_match[2]
            ):
                self._append(least=int(var_match[1]), most=int(var_match[2]))
            else:
                raise ValueError(f"Unexpected <<{part}>> in the template {markup!r}")
        literals = [
            edge for edges in self.edges for edge in edges if edge.token is not None
        ]
        self.fixed_words = len(literals)
        self.mandatory = [edge.token for edge in literals if edge.mandatory]
        self.longest = self.fixed_words + sum(
            edge.most for edges in self.edges for edge in edges
        )
        if optional_stack or not self.mandatory:
            raise ValueError(
                f"A template must close its optional regions and have mandatory wording: {markup!r}"
            )

    def _append(self, **edge_kwargs) -> None:
        self.edges.append([_Edge(len(self.edges) + 1, **edge_kwargs)])

    def run(
        self, tokens: np.ndarray, offsets: np.ndarray, starts: np.ndarray
    ) -> _PartialMatches:
        """Run the NFA from `starts` and return the best match for each position where the mandatory text ends."""
        zeros = np.zeros_like(starts)
        initial = _PartialMatches(
            starts,
            starts,
            offsets[np.searchsorted(offsets, starts, "right")],
            zeros,
            zeros,
        )
        pending = defaultdict(
            list, {0: [initial], len(self.edges): [initial.pick(zeros[:0])]}
        )
        for state, edges in enumerate(self.edges):
            if incoming := pending.pop(state, None):
                active = _PartialMatches(*np.hstack(incoming))
                if len(incoming) > 1:
                    active = _best_match_per_key(active, active.place)
                for edge in edges:
                    pending[edge.target] += [
                        matches
                        for matches in _follow_edge(edge, active, tokens)
                        if len(matches.first)
                    ]
        accepted = _PartialMatches(*np.hstack(pending[len(self.edges)]))
        return _best_match_per_key(accepted, accepted.last_mandatory)


def _follow_edge(
    edge: _Edge, matches: _PartialMatches, tokens: np.ndarray
) -> list[_PartialMatches]:
    if edge.token is None:
        advanced = [
            matches._replace(position=matches.position + count)
            for count in range(edge.least, edge.most + 1)
        ]
        return [
            candidates.pick(candidates.position <= candidates.limit)
            for candidates in advanced
        ]
    is_match = (matches.position < matches.limit) & (
        tokens.take(matches.position, mode="clip") == edge.token
    )
    first, position, limit, fixed_words, last_mandatory = matches.pick(is_match)
    return [
        _PartialMatches(
            first,
            position + 1,
            limit,
            fixed_words + 1,
            position if edge.mandatory else last_mandatory,
        )
    ]


def _best_match_per_key(matches: _PartialMatches, key: np.ndarray) -> _PartialMatches:
    """Deduplicate by key, keeping the match with the most literal words and breaking ties by shortest span."""
    order = np.lexsort((matches.position - matches.first, -matches.fixed_words, key))
    return matches.pick(order[find_runs(key[order])[1][:-1]])


class _Scanner:
    """Matches all templates against a batch of texts, starting only near each template's rarest mandatory word."""

    def __init__(self, templates: list[Template]):
        tokens: dict[str, int] = {}
        self.automata = [_Automaton(template.markup, tokens) for template in templates]
        self.labels = pa.array([template.label for template in templates], pa.string())
        self.vocabulary = pa.array(list(tokens), pa.string())

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, NON_ALPHANUMERIC_BYTES)
        unknown_id = len(self.vocabulary)
        tokens = (
            pc.index_in(words.vocabulary, self.vocabulary)
            .fill_null(unknown_id)
            .to_numpy()[words.codes]
        )
        frequencies = np.bincount(tokens, minlength=unknown_id)
        results = [np.zeros((4, 0), np.int64)]
        for template_id, automaton in enumerate(self.automata):
            rarest_token = min(automaton.mandatory, key=frequencies.__getitem__)
            if frequencies[rarest_token]:
                starts = np.unique(
                    np.flatnonzero(tokens == rarest_token)[:, None]
                    - np.arange(automaton.longest)
                )
                first, end, _, fixed_words, _ = automaton.run(
                    tokens, words.bounds, starts[starts >= 0]
                )
                results.append(
                    np.stack(
                        [
                            np.full(len(first), template_id),
                            first,
                            end - first,
                            fixed_words,
                        ]
                    )
                )

        results = np.hstack(results)
        template_ids, match_starts, lengths, fixed_words = results[
            :, np.argsort(results[1], kind="stable")
        ]
        match_offsets = np.searchsorted(match_starts, words.bounds)
        matches = to_structs(
            label=self.labels.take(template_ids),
            template=template_ids.astype(np.int32),
            first_word=match_starts
            - np.repeat(words.bounds[:-1], np.diff(match_offsets)),
            n_words=lengths,
            score=fixed_words
            / np.array([automaton.fixed_words for automaton in self.automata])[
                template_ids
            ],
        )
        return to_structs(
            n_words=words.counts, matches=to_lists(matches, match_offsets)
        )
