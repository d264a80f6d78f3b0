"""Pre-tokenisation of text without a regular expression engine.

The split rule is the one that byte-level BPE vocabularies are trained with:
contractions ('s 't 're 've 'm 'll 'd), then an optional space before a run of
letters, of digits or of other characters, then white space, where a run before
a word leaves its last character to that word.

Every character becomes a symbol (its class, with one character of lookahead),
and every symbol is a function on a small set of scanner states. Functions
compose associatively, so the state before each character comes from a blocked
prefix scan over arrays instead of a loop over characters.
"""

from __future__ import annotations

import functools
import unicodedata

import numpy as np

OTHER, LETTER, NUMBER, SPACE, EDGE = range(5)

# Characters with the White_Space property.
WHITE_SPACE = [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Letters and numbers that Unicode 16 added; Python's own tables can be older.
LETTERS_16 = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5),
    (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA),
    (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
]
NUMBERS_16 = [
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79),
    (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA),
]

# Symbols: the four classes, then white space before a word (a blank, or any
# other), an apostrophe that may open a contraction of one or two letters, and
# the edge between two texts.
(S_OTHER, S_LETTER, S_NUMBER, S_SPACE, S_BLANK, S_LAST_SPACE, S_SHORT, S_LONG, S_EDGE) = range(9)

# States: what the characters so far allow the next one to join.
(BREAK, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACE, AFTER_BLANK, ONE_LEFT, TWO_LEFT) = range(8)

BLOCK = 64


@functools.cache
def character_classes() -> np.ndarray:
    """The class of every code point, as of Unicode 16."""
    major = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((major.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    for kind, ranges in ((LETTER, LETTERS_16), (NUMBER, NUMBERS_16)):
        for first, last in ranges:
            table[first : last + 1] = kind
    table[WHITE_SPACE] = SPACE
    return table


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a piece starts at this character."""
    if symbol == S_LETTER:
        if state in (ONE_LEFT, TWO_LEFT):
            return (BREAK if state == ONE_LEFT else ONE_LEFT), False
        return IN_LETTERS, state not in (IN_LETTERS, AFTER_BLANK)
    if symbol == S_NUMBER:
        return IN_NUMBERS, state not in (IN_NUMBERS, AFTER_BLANK)
    if symbol == S_SPACE:
        return IN_SPACE, state != IN_SPACE
    if symbol == S_BLANK:
        return AFTER_BLANK, True
    if symbol in (S_LAST_SPACE, S_EDGE):
        return BREAK, True
    joins = state in (IN_OTHERS, AFTER_BLANK)
    if symbol == S_OTHER or joins:
        return IN_OTHERS, not joins
    return (ONE_LEFT if symbol == S_SHORT else TWO_LEFT), True


@functools.cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Functions of the symbols, all compositions of functions, their values, and the starts."""
    basic = [tuple(_step(q, s)[0] for q in range(8)) for s in range(9)]
    known = {f: i for i, f in enumerate(dict.fromkeys([tuple(range(8)), *basic]))}
    todo = list(known)
    while todo:
        f = todo.pop()
        for g in basic:
            h = tuple(g[q] for q in f)
            if h not in known:
                known[h] = len(known)
                todo.append(h)
    functions = list(known)
    compose = np.array([[known[tuple(g[q] for q in f)] for g in functions] for f in functions], np.uint8)
    starts = np.array([[_step(q, s)[1] for s in range(9)] for q in range(8)])
    return np.array([known[f] for f in basic], np.uint8), compose, np.array(functions, np.uint8), starts


def _states_before(functions: np.ndarray, first: int) -> np.ndarray:
    """The state before each position, given each position's function and the first state."""
    _, compose, values, _ = _tables()
    width = len(compose)
    n = len(functions)
    if n <= BLOCK:
        out, state = np.empty(n, np.uint8), first
        for i, f in enumerate(functions.tolist()):
            out[i] = state
            state = values[f, state]
        return out
    rows = -(-n // BLOCK)
    lanes = np.zeros(rows * BLOCK, np.uint8)  # function 0 is the identity
    lanes[:n] = functions
    lanes = np.ascontiguousarray(lanes.reshape(rows, BLOCK).T)
    flat = compose.ravel()
    before = np.zeros_like(lanes)
    for j in range(1, BLOCK):
        before[j] = flat[before[j - 1].astype(np.intp) * width + lanes[j - 1]]
    whole = flat[before[-1].astype(np.intp) * width + lanes[-1]]
    entry = _states_before(whole, first)
    return values.ravel()[before.astype(np.intp) * 8 + entry].T.ravel()[:n]


def piece_bounds(text: str, edges: np.ndarray) -> np.ndarray:
    """Offsets in text where pieces start.

    text holds several texts, each followed by one separator character; edges
    are the separators' offsets. A separator is a piece of its own.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    classes = character_classes()[codes]
    classes[edges] = EDGE
    symbols = classes.copy()
    symbols[edges] = S_EDGE
    after = np.append(classes[1:], np.uint8(EDGE))
    last = np.flatnonzero((classes == SPACE) & (after != SPACE) & (after != EDGE))
    symbols[last] = np.where(codes[last] == 32, S_BLANK, S_LAST_SPACE)
    for i in np.flatnonzero(codes == 39).tolist():
        tail = text[i + 1 : i + 3]
        if tail[:1] in ("s", "t", "m", "d"):
            symbols[i] = S_SHORT
        elif tail in ("re", "ve", "ll"):
            symbols[i] = S_LONG
    symbols[edges] = S_EDGE
    basic, _, _, starts = _tables()
    states = _states_before(basic[symbols], BREAK)
    return np.flatnonzero(starts.ravel()[states.astype(np.intp) * 9 + symbols])
