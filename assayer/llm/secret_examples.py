"""Synthetic training examples for the secret tagger: credentials and hard negatives in prose.

Real secrets are too rare to sample, and those matched by the patterns add no signal beyond the
patterns themselves. All values here are randomly generated; none is a real credential.
"""

import random
import string
from collections.abc import Iterator, Sequence

ALPHANUMERIC = string.ascii_letters + string.digits
# Character sets and common prefixes for generated credentials.
ALPHABETS = (
    ALPHANUMERIC,
    ALPHANUMERIC + "+/",
    ALPHANUMERIC + "-_",
    string.ascii_lowercase + string.digits,
    string.ascii_uppercase + string.digits,
    string.digits + "abcdef",
    string.digits + "ABCDEF",
)
PREFIXES = (
    "",
    "",
    "",
    "",
    "sk-",
    "sk_live_",
    "pk_",
    "key-",
    "ghp_",
    "glpat-",
    "xoxb-",
    "hf_",
)
# Contexts in which credentials appear.
SECRET_TEMPLATES = (
    "Authorization: Bearer {}",
    "Authorization: Basic {}",
    "X-Api-Key: {}",
    'access_key = "{}"',
    '"credential": "{}",',
    "export SECRET_KEY={}",
    "private_key: '{}'",
    "auth={}",
    "--token {}",
    "the password is {}",
    "use the key {}",
    "https://admin:{}@db.example.com/main",
    "{}",
)
# Contexts in which benign values appear, including all credential contexts.
BENIGN_TEMPLATES = (
    *SECRET_TEMPLATES,
    'name = "{}"',
    "see https://www.example.com/docs/{}",
    "/usr/share/{}/index.html",
    "{}@example.org",
    "call {}() first",
)
# Vocabulary for building benign values.
NAME_PARTS = """
    account backup client config default example handler index local manager number report request
    required response server session settings update value your
""".split()


def _generate_credential(rng: random.Random) -> str:
    length = rng.choice((16, 20, 24, 32, 36, 40, 48, 64))
    return rng.choice(PREFIXES) + "".join(rng.choices(rng.choice(ALPHABETS), k=length))


def _generate_hard_negative(rng: random.Random) -> str:
    words = rng.sample(NAME_PARTS, rng.randint(1, 4))
    numbers = [
        str(rng.randrange(10 ** rng.randint(1, 4))) for _ in range(rng.randint(1, 4))
    ]
    return rng.choice(
        (
            "".join(words),
            "".join(words).upper(),
            "".join(map(str.title, words)),
            words[0] + "".join(map(str.title, words[1:])),
            "_".join(words).upper(),
            rng.choice("_-/").join(words),
            rng.choice("_-/").join([*words, numbers[0]]),
            "".join(words[:2]) + numbers[0],
            rng.choice(".-/:").join(numbers),
        )
    )


def generate_synthetic_examples(
    passages: Sequence[str], count: int, seed: int
) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Yield ``count`` texts with their secret spans, alternating positives and hard negatives."""
    rng = random.Random(seed)
    for index in range(count):
        is_secret = index % 2 == 0
        words = (passages[index % len(passages)] if passages else "").split(" ")
        insert_at = rng.randint(0, len(words))
        before, after = rng.choice(
            SECRET_TEMPLATES if is_secret else BENIGN_TEMPLATES
        ).split("{}")
        before = " ".join([*words[:insert_at], before])
        after = " ".join([after, *words[insert_at:]])
        value = _generate_credential(rng) if is_secret else _generate_hard_negative(rng)
        yield before + value + after, [
            (len(before), len(before) + len(value))
        ] * is_secret
