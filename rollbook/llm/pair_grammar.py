"""Re-Pair grammar compression (Larsson and Moffat, 1999) for a single shard of token IDs.

The most frequent adjacent pairs are iteratively replaced with new symbols. The original algorithm replaces one pair
at a time; this implementation replaces thousands per pass and resolves overlaps in favour of the more frequent pair.
"""

from typing import NamedTuple

import numpy as np

from rollbook.llm.text_blocks import lengths_to_offsets

# Storing a rule costs as much as four 16-bit symbols, so replacing a less frequent pair would not save space.
MIN_PAIR_FREQUENCY = 5
_RULES_PER_PASS = 1 << 13
_MIN_GAIN = 0.02
_MAX_NARROW_ALPHABET = 3 << 14
_SLOT_BITS = 18


class Grammar(NamedTuple):
    """A grammar-compressed shard of token IDs.

    Terminal s maps to token ID ``alphabet[s]``; nonterminal ``len(alphabet) + r`` expands to the pair ``rules[r]``.
    ``rule_lengths[r]`` is the number of tokens that rule r expands to, and ``sequence`` is the compressed shard.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    def expand(self) -> np.ndarray:
        """Decompress the entire shard into token IDs."""
        return self._expanded(self.sequence, self._symbol_lengths())

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decompress only the tokens at positions ``[start, stop)``. The range must be within the shard."""
        lengths = self._symbol_lengths()
        symbols = self.sequence
        num_terminals = len(self.alphabet)
        while start < stop:
            offsets = lengths_to_offsets(lengths[symbols])
            start_index = np.searchsorted(offsets, start, "right") - 1
            stop_index = np.searchsorted(offsets, stop)
            symbols = symbols[start_index:stop_index]
            if offsets[start_index] < start:
                symbols = np.concatenate(
                    [self.rules[symbols[0] - num_terminals], symbols[1:]]
                )
            elif offsets[stop_index] > stop:
                symbols = np.concatenate(
                    [symbols[:-1], self.rules[symbols[-1] - num_terminals]]
                )
            else:
                return self._expanded(symbols, lengths)
            start = start - offsets[start_index]
            stop = stop - offsets[start_index]
        return self.alphabet[:0]

    def _symbol_lengths(self) -> np.ndarray:
        return np.concatenate(
            [np.ones(len(self.alphabet), np.int64), self.rule_lengths]
        )

    def _expanded(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Decode symbols by writing each at its output offset and expanding nonterminals until none remain."""
        offsets = lengths_to_offsets(lengths[symbols])
        result = np.empty(offsets[-1], symbols.dtype)
        positions = offsets[:-1]
        left_symbols, right_symbols = np.ascontiguousarray(self.rules.T)
        while len(symbols):
            result[positions] = symbols
            pending = np.flatnonzero(symbols >= len(self.alphabet))
            rule_ids = symbols[pending].astype(np.intp) - len(self.alphabet)
            positions = positions[pending]
            left = left_symbols[rule_ids]
            symbols = np.concatenate([left, right_symbols[rule_ids]])
            positions = np.concatenate([positions, positions + lengths[left]])
        return self.alphabet[result]


def symbol_dtype(alphabet_size: int) -> np.dtype:
    """Return a 16-bit dtype if it leaves enough symbol values for rules, otherwise a 32-bit dtype."""
    return np.dtype("<u2" if alphabet_size <= _MAX_NARROW_ALPHABET else "<u4")


def compress(token_ids: np.ndarray) -> Grammar:
    """Replace pairs until a pass saves less than 2% or the symbol space is exhausted. Ties go to the smaller pair."""
    is_present = np.zeros(int(token_ids.max(initial=0)) + 1, bool)
    is_present[token_ids] = True
    alphabet = np.flatnonzero(is_present).astype("<u4")
    dtype = symbol_dtype(len(alphabet))
    sequence = (np.cumsum(is_present) - 1).astype(dtype)[token_ids]
    rules = np.zeros((0, 2), dtype)
    lengths = np.ones(len(alphabet), "<u4")
    while len(sequence) > MIN_PAIR_FREQUENCY and (
        num_free_symbols := np.iinfo(dtype).max - len(lengths)
    ):
        previous_length = len(sequence)
        sequence, new_rules = _replace_pairs(
            sequence, len(lengths), min(num_free_symbols, _RULES_PER_PASS)
        )
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate(
            [lengths, lengths[new_rules].sum(axis=1, dtype=lengths.dtype)]
        )
        if len(sequence) > previous_length * (1 - _MIN_GAIN):
            break
    return Grammar(alphabet, rules, lengths[len(alphabet) :], sequence)


def _replace_pairs(
    sequence: np.ndarray, first_symbol: int, max_rules: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement pass and return the compressed sequence and the new rules."""
    bits = 8 * sequence.itemsize
    pairs = sequence[:-1].astype(f"u{2 * sequence.itemsize}") << bits | sequence[1:]
    frequent_pairs = _get_most_frequent_pairs(pairs, max_rules)
    ranks = _lookup_pair_ranks(pairs, frequent_pairs)
    positions = _select_non_overlapping_pairs(ranks, unranked=len(frequent_pairs))
    ranks = ranks[positions]

    meets_min_frequency = (
        np.bincount(ranks, minlength=len(frequent_pairs)) >= MIN_PAIR_FREQUENCY
    )
    selected_indices = np.flatnonzero(meets_min_frequency[ranks])
    positions = positions[selected_indices]
    selected_pairs = frequent_pairs[meets_min_frequency]
    sequence[positions] = (first_symbol - 1 + np.cumsum(meets_min_frequency)).astype(
        sequence.dtype
    )[ranks[selected_indices]]
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[positions + 1] = False
    return sequence.compress(keep_mask), np.stack(
        [selected_pairs >> bits, selected_pairs], axis=1
    ).astype(sequence.dtype)


def _get_most_frequent_pairs(pairs: np.ndarray, limit: int) -> np.ndarray:
    sorted_pairs = np.sort(pairs)
    shifted = sorted_pairs[MIN_PAIR_FREQUENCY - 1 :]
    frequent_pairs, excess_counts = np.unique(
        shifted.compress(shifted == sorted_pairs[: len(shifted)]), return_counts=True
    )
    return frequent_pairs[np.argsort(-excess_counts, kind="stable")[:limit]]


def _lookup_pair_ranks(pairs: np.ndarray, frequent_pairs: np.ndarray) -> np.ndarray:
    """Return each pair's index in ``frequent_pairs``, or ``len(frequent_pairs)`` if it is not found.

    On a hash collision, the less frequent pair is deferred to a later pass.
    """
    bits = 8 * pairs.itemsize

    def hash_to_slots(keys: np.ndarray) -> np.ndarray:
        return (
            keys * keys.dtype.type(0x9E3779B97F4A7C15 >> 64 - bits) >> bits - _SLOT_BITS
        )

    unranked = np.uint16(len(frequent_pairs))
    hash_table = np.full(1 << _SLOT_BITS, unranked)
    np.minimum.at(
        hash_table, hash_to_slots(frequent_pairs), np.arange(unranked, dtype=np.uint16)
    )
    ranks = hash_table[hash_to_slots(pairs)]
    return np.maximum(
        ranks, (np.append(frequent_pairs, pairs[:1])[ranks] != pairs) * unranked
    )


def _select_non_overlapping_pairs(ranks: np.ndarray, unranked: int) -> np.ndarray:
    """Return the positions of ranked pairs that are not outranked by an adjacent pair.

    Within a run of identical symbols, every other position is selected.
    """
    is_selected = ranks < unranked
    is_selected[1:] &= ranks[1:] <= ranks[:-1]
    is_selected[:-1] &= ranks[:-1] <= ranks[1:]
    overlap_positions = np.flatnonzero(is_selected[1:] & is_selected[:-1]) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(overlap_positions, prepend=-1) > 1, overlap_positions, 0)
    )
    is_selected[overlap_positions[(overlap_positions - run_starts) % 2 == 0]] = False
    return np.flatnonzero(is_selected)
