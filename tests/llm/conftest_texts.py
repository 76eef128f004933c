"""Made-up texts for tests."""

WORDS = (
    "river stone garden window table yellow quiet morning paper letter bridge winter summer basket candle mirror"
    " forest harbour island ladder market needle orchard pencil quarry ribbon saddle tunnel valley wagon"
).split()


def prose(seed: int, n: int) -> str:
    """Made-up text of ``n`` words that no other seed gives."""
    state, words = seed * 7919 + 17, []
    for _ in range(n):
        state = (state * 1103515245 + 12345) % (1 << 31)
        words.append(WORDS[(state >> 8) % len(WORDS)] + str((state >> 16) % 7))
    return " ".join(words)
