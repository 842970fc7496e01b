"""A small synthetic dataset for training the PII model when no annotated corpus is available.

All values are randomly generated. PII values and similar-looking negatives are embedded in filler text, with or
without context keywords, so the model has to learn from both format and context.
"""

import random
import string

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators.frames import from_records

EXAMPLES_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# In a value format, each of these placeholders is replaced by one random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "^": string.ascii_uppercase,
    "~": "0123456789abcdef",
    "?": string.ascii_letters + string.digits,
    "!": string.ascii_uppercase + "234567",
}

# Each template is (kind, context prefixes, value formats). The kind is None for negative examples.
_TEMPLATES = (
    (
        "mailbox",
        "|write to |email: |contact ",
        "{w} [at] {w} [dot] com|{w}.{w}(at){w}(dot)org",
    ),
    ("mailbox", "|write to |email: |contact ", "{w} at {w} dot net|{w}é@{w}.de"),
    ("mailbox", "mail |email: |reach me, ", "{w} at {w}.com|{w}## @ {w}.org"),
    (
        None,
        "|look |we arrived ",
        "{w} at {w}.{w}|available at {w}.com|{w} at ##.##|{w} @ #.##",
    ),
    (
        "telephone",
        "|call |tel. |fax: |phone me on ",
        "(%##) ###-####|%##-###-####|%##.###.####|+1 (%##) ###-####",
    ),
    (
        "telephone",
        "|call |Telefon |mobile: ",
        "0%# #### ####|0% ## ## ## ##|0%##/#######|(0%#) ### ####",
    ),
    (
        "telephone",
        "call |phone number |dial |cell ",
        "%#########|%## ### ###|%##-####|%## ### ####",
    ),
    (
        None,
        "order |invoice |part no. |tracking |serial ",
        "%#########|%##-###-####|%##-##-####|^^#######|%########",
    ),
    (
        None,
        "|years |pages |total |ISBN ",
        "19##-20##|%##-####|% ### ###|%#.###.###|978-#-###-#####-#|%#######",
    ),
    (
        None,
        "|price |at ",
        "%####.##|%#.######|## ## ## ##|% # # # # # #|%########|^#######|%#########",
    ),
    ("payment", "|card |visa |paid by credit card ", "{card}"),
    (None, "|order |tracking |serial ", "{no_card}"),
    (
        "host",
        "|from |client |ip ",
        "2001:db8:~~~~:~~~::~~~~|fe80::~~~~:~~~:~~~~:~~~~|2~~~:~~~:~~:~~~~:~:~~:~~~:~~~~",
    ),
    ("host", "|from |client |ip ", "1##[.]%#[.]1##[.]%#"),
    (None, "|at |version |section ", "1#:##:##|%:##:##|::|%.#.#.#.#|1#.#.3##.9##"),
    ("account", "|IBAN |transfer to ", "{iban}"),
    (None, "|ref |model ", "^^## #### #### ####|^^##^^^^########"),
    ("identity", "|SSN |social security number ", "###-##-####"),
    (
        "identity",
        "SSN: |passport no. |taxpayer id |licence ",
        "#########|^########|### ## ####|^^#######",
    ),
    (
        "birthday",
        "born |born on |DOB: |date of birth |geboren am ",
        "19##-0%-1#|1#/0%/19##|%.%.200#",
    ),
    (
        None,
        "|on |published |updated |until ",
        "20##-0%-1#|1#/0%/19##|%.%.20##|19##-0%-1#",
    ),
    (
        "secret",
        'password=|pwd: |token = "|api_key=|secret: ',
        "{hex}|????????|????????????????|{w}##?",
    ),
    ("secret", "|key |Bearer ", f"AKIA{'!' * 16}|ghp_{'?' * 36}|sk-{'?' * 24}"),
    (
        None,
        "password=|token: |key = |secret: ",
        "none|required|<your-{w}>|${{{w}}}|********|changeme|string|xxxxxxxx",
    ),
    (None, "the key: |a pass: |one token: ", "{w}"),
    (
        None,
        "|commit |checksum |sha |see /",
        "{hex}~~~~~~~~|{w}-{w}-{w}-{w}-20##|~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
    ),
    ("name", "Mr. |Mrs |Dr. |Frau |my name is |Dear |Name: ", "{W} {W}|{W}"),
    (
        None,
        "Dear ",
        "Sir|Madam|Customer|Team|Reader|Friends|Colleagues|Valued Customer",
    ),
    (
        "address",
        "|at |she lives at |ship to ",
        "%# {W} Street|%## {W} {W} Road|%### {W} Ave, {W}, ^^ %####|% {W} Lane",
    ),
    (
        "address",
        "|wohnt |adresse: ",
        "{W}straße %#|{W}weg %, %#### {W}|%# rue de la {W}, %#### {W}|Calle {W}, %#",
    ),
    (
        None,
        "|in |since ",
        "19## {W} Street|20## {W} Square|{W}platz 19##|Plaza {W}, 20##",
    ),
    (None, "chapter |page |section |part ", "%# The {W} Road|% {W} Way|%# {W} Court"),
)
_FILLER_WORDS = "the a and of to in it was that we they then but so very with for on this had not there when our".split()


def generate_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` synthetic texts, each labelled with its PII ``spans``."""
    rng = random.Random(seed)
    return from_records(
        spark, (_generate_example(rng) for _ in range(count)), EXAMPLES_SCHEMA
    )


def _generate_example(rng: random.Random) -> dict:
    kind, prefixes, formats = rng.choice(_TEMPLATES)
    filler = [
        " ".join(rng.choices(_FILLER_WORDS, k=rng.randint(1, 6))) for _ in range(2)
    ]
    left_context = f"{filler[0]} {rng.choice(prefixes.split('|'))}"
    chars = (
        rng.choice(_ALPHABETS.get(char, char))
        for char in rng.choice(formats.split("|"))
    )
    value = "".join(chars).format_map(_RandomFieldValues(rng))
    spans = (
        [{"kind": kind, "start": len(left_context), "end": len(left_context + value)}]
        if kind
        else []
    )
    return {
        "text": left_context + value + rng.choice((" ", ", ", ". ")) + filler[1],
        "spans": spans,
    }


class _RandomFieldValues:
    """A mapping for ``str.format_map`` that generates a new random value on each field lookup."""

    def __init__(self, rng: random.Random):
        self._chance = rng

    def __getitem__(self, name: str) -> str:
        match name:
            case "hex":
                return self._drawn(_ALPHABETS["~"], self._chance.randint(12, 40))
            case "card" | "no_card":
                payload = "4" + self._drawn(string.digits, 14)
                luhn_sum = sum(
                    sum(divmod(int(digit) * (2 - i % 2), 10))
                    for i, digit in enumerate(payload)
                )
                check_digit_offset = 0 if name == "card" else self._chance.randint(1, 9)
                return self._grouped(
                    f"{payload}{(check_digit_offset - luhn_sum) % 10}",
                    ("", " ", "-", "."),
                )
            case "iban":
                country = self._drawn(string.ascii_uppercase, 2)
                payload = self._drawn(string.digits, self._chance.randint(12, 22))
                remainder = (
                    int(
                        payload
                        + "".join(str(int(letter, 36)) for letter in country)
                        + "00"
                    )
                    % 97
                )
                return self._grouped(
                    f"{country}{98 - remainder:02d}{payload}", ("", " ")
                )
        word = self._drawn(string.ascii_lowercase, self._chance.randint(4, 9))
        return word.title() if name == "W" else word

    def _drawn(self, alphabet: str, length: int) -> str:
        return "".join(self._chance.choices(alphabet, k=length))

    def _grouped(self, value: str, separators: tuple[str, ...]) -> str:
        return self._chance.choice(separators).join(
            value[start : start + 4] for start in range(0, len(value), 4)
        )
