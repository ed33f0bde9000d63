"""Generated examples for training the personal-data classifier. All names and numbers are made up."""

from __future__ import annotations

import random
from collections.abc import Iterator

FILLER = (
    "the report of last week was sent to all members and they will answer in time for that meeting "
    "der bericht wurde an alle gesendet und le rapport est dans une autre salle el informe de la semana"
).split()
NAMES = "ana tom.reed j.smith maria_lopez kim99 p-weber lee info sales.team".split()
HOSTS = "example mail-host acme northwind contoso initech".split()
ENDINGS = "com org net de fr es co.uk".split()
LEADS = {
    "email": ["", "", "email", "write to", "contact", "mail:"],
    "phone": ["", "call", "tel.", "phone:", "mobile", "fax", "call me on"],
    "card": ["card", "visa", "credit card:", "charge my card", "payment with"],
    "ip": ["", "ip", "host", "login from address", "server"],
}
OTHER_LEADS = ["", "", "order", "invoice no", "isbn", "version", "date:", "pages", "total", "ref", "serial number", "id", "between"]


def _digits(rng: random.Random, count: int) -> str:
    return str(rng.randint(1, 9)) + "".join(str(rng.randint(0, 9)) for _ in range(count - 1))


def _private(rng: random.Random, kind: str) -> str:
    d = lambda n: _digits(rng, n)
    if kind == "email":
        at = rng.choice(["(at)", "[at]", " [at] ", " (at) ", " at ", " @ "])
        dot = rng.choice(["(dot)", "[dot]", " [dot] ", " dot ", "."]) if "@" not in at else "."
        address = rng.choice(NAMES) + at + rng.choice(HOSTS) + dot + rng.choice(ENDINGS[:6])
        return address.upper() if rng.random() < 0.1 else address
    if kind == "phone":
        return rng.choice([
            f"({d(3)}) {d(3)}-{d(4)}", f"{d(3)}-{d(3)}-{d(4)}", f"{d(3)}.{d(3)}.{d(4)}", f"00{d(2)} {d(3)} {d(3)} {d(4)}",
            f"0{d(2)} {d(4)} {d(4)}", f"({d(3)}) {d(3)} {d(4)}", f"00{d(2)}-{d(2)}-{d(7)[:4]}-{d(4)}",
        ])
    if kind == "card":
        return rng.choice([" ", "-", ".", "/", "  "]).join(d(4) for _ in range(4))
    dot = rng.choice(["[.]", "(.)", "[dot]"])
    return dot.join(str(rng.randint(1, 255)) for _ in range(4)) if rng.random() < 0.6 else ":".join(f"{rng.randint(4096, 65535):x}" for _ in range(8))


def _harmless(rng: random.Random) -> str:
    d = lambda n: _digits(rng, n)
    year = str(rng.randint(1900, 2099))
    return rng.choice([
        f"{year}-{rng.randint(10, 12)}-{rng.randint(10, 28)}", f"{rng.randint(10, 28)}/{rng.randint(10, 12)}/{year}", f"{year} - {year}", f"{d(3)} {d(3)}",
        f"{d(2)} {d(3)} {d(3)}", f"{d(10)}", f"{d(12)}", f"{d(13)}", f"978-{d(1)}-{d(2)}-{d(6)}-{d(1)}", f"{d(2)}.{d(2)}.{d(2)}", f"{d(3)}/{d(3)}",
        f"{d(4)} {d(4)} {d(4)} {d(4)}", f"{d(2)}:{d(2)}:{d(2)}:{d(2)}", f"{rng.choice(FILLER)} at {rng.choice(FILLER)} dot {rng.choice(FILLER)}",
        f"{rng.choice(FILLER)} at {rng.choice(FILLER)}. {rng.choice(FILLER).title()}", f"{rng.choice(FILLER)} at {rng.choice(HOSTS)}.{rng.choice(ENDINGS[:6])}",
        f"{d(5)}-{d(5)}", f"{d(2)} {d(2)} {d(2)} {d(2)}", f"{d(2)}-{d(2)}-{d(2)}", f"{d(4)} {d(4)}", f"{d(3)}.{d(3)}.{d(3)}",
    ])


def labelled_examples(seed: int, count: int = 4000) -> Iterator[tuple[str, int, int, str | None]]:
    """Texts with one span each: text, start, end, and the kind if the span is personal data."""
    rng = random.Random(seed)
    for i in range(count):
        kind = rng.choice(tuple(LEADS)) if i % 2 else None
        span = _private(rng, kind) if kind else _harmless(rng)
        lead = rng.choice(LEADS[kind] if kind else OTHER_LEADS)
        before = " ".join([*rng.choices(FILLER, k=rng.randint(0, 8)), *([lead] if lead else [])])
        before += rng.choice([" ", " ", "\n", ", "]) if before else ""
        after = rng.choice([" ", ". ", ", ", "\n"]) + " ".join(rng.choices(FILLER, k=rng.randint(0, 8)))
        yield before + span + after, len(before), len(before) + len(span), kind
