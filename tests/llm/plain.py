"""Plain Python versions of what the operators compute, over short lists of texts."""

from __future__ import annotations

import hashlib
import itertools
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LICENSE_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}

#: Made-up texts with nulls, odd spaces, rare characters, broken words and long runs.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "word", "Hello world, it's 3 o'clock.", "tabs\tand\r\nline ends\x0b\x0c end ",
    "ünïcödé wörds in a línë, twice: ünïcödé wörds in a línë", "日本語のテキスト 한국어 العربية हिन्दी", "emoji 👩‍👩‍👧 🏳️‍🌈 \U0010ffff   nbsp em",
    "<|endoftext|> in <|endoftext|><s> </s> <unk> ▁ ▁▁x", "\x00zero\x7f", "x" * 5000, "ab " * 3000, "- " * 40, "1234567890" * 300,
    "one two three four five " * 30, "İstanbul ſ K ﬁ ﬀ Å é İ", "  leading   and   inner   spaces  ", "same line\nsame line\nsame line\n",
]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def quality_facts(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows: dict[tuple[str, ...], list[int]] = {}
    for i in range(len(words) - 4):
        windows.setdefault(tuple(words[i:i + 5]), []).append(i)
    repeated = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def personal_spans(text: str | None) -> list[tuple[int, int, str, int]]:
    """(start, place of kind, kind, end) of every strict span."""
    found = []
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for place, (kind, pattern) in enumerate(patterns.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": lambda m=m: True, "ip": lambda m=m: all(int(x) <= 255 for x in m[0].split(".")),
                    "card": lambda d=digits: 12 <= len(d) <= 19 and luhn(d), "phone": lambda d=digits: 9 <= len(d) <= 15}[kind]
            if good():
                found.append((m.start(), place, kind, m.end()))
    return sorted(found)


def license_places(text: str | None, phrases: dict[str, str]) -> tuple[int, list[int], list[str]]:
    words = LICENSE_WORD.findall((text or "").translate(UPPER))
    found = []
    for phrase, label in phrases.items():
        own = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i:i + len(own)] == own]
    return len(words), sorted(i for i, _ in found), sorted({label for _, label in found})


def windows(text: str | None) -> frozenset:
    words = WORD.findall(text or "")
    return frozenset(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))


def near_groups(texts: dict[int, str | None], similarity: float = 0.8) -> dict[int, int]:
    """The smallest id linked to each id by equal or similar texts."""
    sets = {i: windows(t) for i, t in texts.items()}
    holders: dict[tuple, list[int]] = {}
    for i, s in sets.items():
        for w in s:
            holders.setdefault(w, []).append(i)
    group = {i: i for i in texts}

    def top(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    for i, own in sets.items():
        for j in {j for w in own for j in holders[w] if j < i}:
            if len(own & sets[j]) >= similarity * len(own | sets[j]) - 1e-9:
                a, b = top(i), top(j)
                group[max(a, b)] = min(a, b)
    return {i: top(i) for i in texts}


def best_matches(rows: list[tuple[int, list[int]]], is_query, k: int) -> list[tuple[int, int, int, int]]:
    out = []
    for a, (query, v) in enumerate(rows):
        if is_query(query):
            scores = sorted((-sum(x * y for x, y in zip(v, w, strict=True)), i) for b, (i, w) in enumerate(rows) if a != b)
            out += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def all_state_paths(start, moves, emits, classes) -> float:
    """Probability of a class sequence as a sum over every path of states."""
    total = 0.0
    for path in itertools.product(range(len(start)), repeat=len(classes)):
        p = start[path[0]] * emits[path[0]][classes[0]]
        for a, b, c in zip(path, path[1:], classes[1:], strict=False):
            p *= moves[a][b] * emits[b][c]
        total += p
    return total
