"""Synthetic labelled URLs for bootstrapping the classifier, independent of any site rules.

Blocked URLs contain a gambling, online pharmacy, adult, tracker, spam or scam keyword in the host, the path or both.
Allowed URLs use everyday topics, random names, or hard negatives (benign words spelled much like blocked ones).
Subdomains, domain suffixes and path structures are sampled identically for both classes. Prefer real labelled URLs
when available: this dataset covers only the topics listed here, and a model trained on it flags any name that
contains a complete blocked word.
"""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

BLOCKED_WORDS = """casino poker bets betting jackpot slots roulette lottery blackjack gambling bookmaker pills viagra cialis
    steroids noprescription adult porn xxx escort nude camgirls adserver adclick adtracker popunder clickbait spam
    linkfarm backlinks phishing malware warez keygen torrent payday replica getrich giveaway""".split()
ALLOWED_WORDS = """library news recipes museum university school weather travel garden history science music theatre clinic
    health journal council transport forum wiki docs books sports photos research bakery nature about contact help
    support blog article events jobs shop store products search guide manual reference archive software project
    community free best online top cheap win city home family business market review video game login account""".split()
HARD_NEGATIVE_WORDS = """alphabet better diabetes setting jacket teapot pilots plots slope pottery battery cassette casual
    domino broker joker route palette blackbird bookshop rambling pillar spill hills skills mills niagara diagram
    specialist social asteroid consult result popcorn portal import escape resort cameras downloads threads leads
    address tractor popular space spanish spare spatial spa farming fishing hardware keyboard current holiday reply
    ostrich pillory pillage""".split()

SUBDOMAINS = "www m blog en shop docs news static app".split()
DOMAIN_SUFFIXES = "com com com net net org org info io de fr co.uk example.com example.net example.org".split()
PATH_SEGMENTS = "de en es fr 2019 2023 p tag category v2".split()


def generate_labelled_urls(
    spark: SparkSession, n: int = 5000, seed: int = 0
) -> DataFrame:
    """Generate ``n`` rows of ``url`` and ``blocked``, about 40% of them blocked. Deterministic for a given seed."""
    rng = random.Random(seed)

    def random_pseudoword(n_syllables: int) -> str:
        syllable_parts = [
            "bcdfghjklmnpqrstvwz",
            ["", "", "", "h", "l", "r"],
            "aeiou",
            ["", "", "n", "r", "s", "t"],
        ]
        return "".join(rng.choice(options) for options in syllable_parts * n_syllables)

    def random_hard_negative() -> str:
        """Generate a benign word with a blocked word's prefix, so the model learns not to block on a prefix alone."""
        word = rng.choice(BLOCKED_WORDS)
        prefix_length = rng.randint(3, 4)
        candidate = (
            word[:prefix_length]
            + rng.choice(["", *"aeiou"])
            + random_pseudoword(1)[: rng.randint(1, 3)]
        )
        return (
            random_pseudoword(2)
            if any(blocked_word in candidate for blocked_word in BLOCKED_WORDS)
            else candidate
        )

    def random_allowed_word() -> str:
        candidates = [
            random_pseudoword(rng.randint(1, 3)),
            rng.choice(ALLOWED_WORDS),
            rng.choice(HARD_NEGATIVE_WORDS),
            random_hard_negative(),
        ]
        return rng.choice(candidates)

    def random_phrase(is_blocked: bool, max_words: int, separators: list[str]) -> str:
        words = [rng.choice(BLOCKED_WORDS) if is_blocked else random_allowed_word()]
        words += [random_allowed_word() for _ in range(rng.randrange(max_words))]
        return rng.choice(separators).join(rng.sample(words, len(words))) + rng.choice(
            [*[""] * 6, "24", "4u", "7"]
        )

    def random_url(host_blocked: bool, path_blocked: bool) -> str:
        labels = [
            rng.choice(["", rng.choice(SUBDOMAINS)]),
            random_phrase(host_blocked, 2, ["", "-", "."]),
            rng.choice(DOMAIN_SUFFIXES),
        ]
        topic = (
            random_phrase(path_blocked, 2, ["-", "/", "_"])
            if path_blocked or rng.random() < 0.5
            else ""
        )
        segments = [
            rng.choice(["", rng.choice(PATH_SEGMENTS)]),
            topic,
            rng.choice(["", str(rng.randrange(10_000))]),
        ]
        path = "/".join(filter(None, segments))
        return f"https://{'.'.join(filter(None, labels))}/{path}{rng.choice(['', '/', '.html', '.php']) * bool(path)}"

    blocked_flags = rng.choices(
        [(False, False), (True, False), (False, True), (True, True)],
        [60, 20, 15, 5],
        k=n,
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [
                {"url": random_url(*flags), "blocked": any(flags)}
                for flags in blocked_flags
            ]
        )
    )
