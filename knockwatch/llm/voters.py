"""Lexicon and regex labelling functions (voters) for toxicity, and term extraction for the lexicons.

A term is a word or stem paired with a minimum occurrence count of one, two or three. A stem that
occasionally appears in harmless words may still be predictive when it is repeated.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from knockwatch.llm.arrays import KeyIndex, Ragged, mix64, ranges, run_bounds
from knockwatch.llm.words import split_lowercase_words

STEM_BYTES = (4, 5, 6, 7)
_MAX_OCCURRENCES = 3
_OCCURRENCE_BITS = 2

# Common abusive English words, by category. Words in other languages are mined from labels.
WORD_LISTS = {
    "stupidity": "idiot idiots idiotic moron morons imbecile stupid dumb dumbass dimwit halfwit cretin",
    "contempt": "loser losers pathetic worthless clown clowns jerk creep freak lowlife",
    "disgust": "disgusting scum scumbag trash filth vermin vile repulsive subhuman",
    "profanity": "fuck fucking fucker shit bullshit asshole bastard bitch cunt prick wanker",
}
# RE2 patterns for abusive language.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:idiot|moron|loser|fool|stupid|ugly|useless)",
    "threat": r"(?i)\b(?:kill|hurt|beat|shoot|stab) (?:you|yourself)\b|\bgo die\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|screw you|nobody likes you|i hate you)\b",
    "masked_profanity": r"(?i)\b(?:f\*+c?k|sh[*!1]t|b[*!1]tch|a\$\$hole)",
    "shouting": r"[A-Z]{3}!+ [A-Z]{3}",
}


class Voters(NamedTuple):
    """Named ``lexicons`` of term keys and named regex ``patterns``. Each either flags a text or abstains."""

    lexicons: dict[str, np.ndarray]
    patterns: dict[str, str]

    def names(self) -> list[str]:
        """Return the voter names in bitmask order."""
        return [*self.lexicons, *self.patterns]


class TermCounter:
    """Applies ``voters`` to texts and finds which of their lexicon terms and any ``extra_terms`` occur."""

    def __init__(self, voters: Voters, extra_terms: np.ndarray | None = None) -> None:
        self.voters = voters
        term_arrays = [
            *voters.lexicons.values(),
            np.zeros(0, np.uint64) if extra_terms is None else extra_terms,
        ]
        self.terms = np.unique(np.concatenate(term_arrays))
        self._index = KeyIndex(self.terms)
        self._forms = KeyIndex(np.unique(self.terms >> _OCCURRENCE_BITS))
        self._voter_bits = np.zeros(len(self.terms), np.int64)
        for bit, lexicon in enumerate(voters.lexicons.values()):
            self._voter_bits[self._index.find(lexicon)] |= 1 << bit

    def read(self, texts: pa.Array) -> tuple[np.ndarray, Ragged]:
        """Return each text's vote bitmask and the indices of its terms in ``self.terms``."""
        forms = _word_form_keys(texts)
        keys, bounds = _to_term_keys(forms.where(self._forms.find(forms.values) >= 0))
        indices = self._index.find(keys)
        matches = Ragged(indices, bounds).where(indices >= 0)

        votes = np.zeros(len(texts), np.int64)
        np.bitwise_or.at(votes, matches.owners(), self._voter_bits[matches.values])
        for bit, pattern in enumerate(
            self.voters.patterns.values(), len(self.voters.lexicons)
        ):
            votes |= (
                pc.match_substring_regex(texts, pattern).cast(pa.int64()).to_numpy()
                << bit
            )
        return votes, matches


def built_in_voters() -> Voters:
    """Return the default voters, which need no labelled data."""
    hashes = {
        name: split_lowercase_words(pa.array([words])).hashes().values
        for name, words in WORD_LISTS.items()
    }
    return Voters(
        {
            name: keys >> _OCCURRENCE_BITS << _OCCURRENCE_BITS
            for name, keys in hashes.items()
        },
        PATTERNS,
    )


def terms_of(texts: pa.Array) -> Ragged:
    """Return the distinct term keys of each text."""
    return _to_term_keys(_word_form_keys(texts))


def greedy_cover_lexicons(
    count_uncovered: Callable[[list[int]], np.ndarray],
    clean_counts: np.ndarray,
    lexicon_count: int,
    min_gain: float = 3,
) -> list[np.ndarray]:
    """Build ``lexicon_count`` disjoint arrays of term indices, each a greedy set cover of the toxic rows.

    For each term, ``clean_counts`` is the number of non-toxic rows containing it, and
    ``count_uncovered(selected)`` the number of toxic rows containing it but none of the ``selected`` terms.
    One term covers a whole group of near-duplicates, which keeps their many rare words out of the lexicon.
    """
    cost = 2.0 * clean_counts
    lexicons = []
    for _ in range(lexicon_count):
        selected = []
        while (gains := count_uncovered(selected) - cost).max(
            initial=-np.inf
        ) >= min_gain:
            selected.append(gains.argmax())
        lexicons.append(np.array(selected, int))
        cost[lexicons[-1]] = np.inf
    return lexicons


def _word_form_keys(texts: pa.Array) -> Ragged:
    """Return the keys of each lower-cased word and of its stems, which are fixed-length byte prefixes."""
    words = split_lowercase_words(texts)
    prefixes = words.first_bytes()
    lengths = words.ends - words.starts
    stems = [prefixes & ((1 << 8 * size) - 1) for size in STEM_BYTES]
    keys = np.column_stack([words.hashes().values >> _OCCURRENCE_BITS, *stems])
    long_enough = lengths[:, None] >= np.array([1, *STEM_BYTES])
    return Ragged(keys.ravel(), words.bounds * keys.shape[1]).where(long_enough.ravel())


def _to_term_keys(forms: Ragged) -> Ragged:
    """Return one term key for each of the first ``_MAX_OCCURRENCES`` occurrences of a word form in a text."""
    form_text_keys = mix64(forms.values) + forms.owners().view(np.uint64)
    order = np.argsort(form_text_keys)
    run_lengths = np.diff(run_bounds(form_text_keys[order]))
    occurrence = np.empty(len(form_text_keys), np.uint64)
    occurrence[order] = ranges(np.zeros_like(run_lengths), run_lengths).values
    return Ragged(forms.values << _OCCURRENCE_BITS | occurrence, forms.bounds).where(
        occurrence < _MAX_OCCURRENCES
    )
