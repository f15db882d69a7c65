"""Probabilistic automata inferred from example strings by state merging.

The examples form a prefix tree whose states count how often they are passed
and left by each symbol. States whose counts could come from the same
distribution (Hoeffding's bound), and whose successors could too, are merged.
"""

from __future__ import annotations

from math import log, sqrt

END = ""


class Automaton:
    def __init__(self, examples: list[str], alpha: float = 0.01):
        self.next: list[dict[str, int]] = [{}]
        self.count: list[dict[str, int]] = [{}]
        for text in sorted(examples):
            state = 0
            for symbol in text:
                self.count[state][symbol] = self.count[state].get(symbol, 0) + 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.count.append({})
                state = self.next[state][symbol]
            self.count[state][END] = self.count[state].get(END, 0) + 1
        self.bound = sqrt(0.5 * log(2 / alpha))
        self._merge_all()

    def _similar(self, a: int, b: int) -> bool:
        pending = [(a, b)]
        while pending:
            a, b = pending.pop()
            x, y = self.count[a], self.count[b]
            n, m = sum(x.values()), sum(y.values())
            if not n or not m:
                continue
            most = self.bound * (1 / sqrt(n) + 1 / sqrt(m))
            if most < 1:
                for symbol in x.keys() | y.keys():
                    if abs(x.get(symbol, 0) / n - y.get(symbol, 0) / m) > most:
                        return False
                pending += [(self.next[a][s], self.next[b][s]) for s in self.next[a].keys() & self.next[b].keys()
                            if self.next[a][s] != self.next[b][s]]
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add a state that still is the root of a tree, and all below it, to another state."""
        pending = [(into, tree)]
        while pending:
            into, tree = pending.pop()
            for symbol, n in self.count[tree].items():
                self.count[into][symbol] = self.count[into].get(symbol, 0) + n
            for symbol, child in self.next[tree].items():
                if symbol in self.next[into]:
                    pending.append((self.next[into][symbol], child))
                else:
                    self.next[into][symbol] = child

    def _merge_all(self) -> None:
        settled = [0]
        known = {0}
        at = 0
        while at < len(settled):
            state = settled[at]
            for symbol in sorted(self.next[state]):
                child = self.next[state][symbol]
                if child in known:
                    continue
                same = next((s for s in settled if self._similar(s, child)), None)
                if same is None:
                    settled.append(child)
                    known.add(child)
                else:
                    self.next[state][symbol] = same
                    self._fold(same, child)
                    at = -1  # folding may have given settled states new successors
                    break
            at += 1
        self.states = len(settled)

    def log_likelihood(self, text: str, symbols: int) -> float:
        """Log probability of the string; unseen steps share one smoothed count."""
        state: int | None = 0
        total = 0.0
        for symbol in [*text, END]:
            if state is None:
                total -= log(symbols + 1) + 2
                continue
            counts = self.count[state]
            total += log((counts.get(symbol, 0) + 0.05) / (sum(counts.values()) + 0.05 * (symbols + 1)))
            state = self.next[state].get(symbol)
        return total
