"""Generate synthetic PII training examples for corpora without annotations.

Fake names and numbers are injected into passages from the corpus. A first mention has a cue, such
as a title, and later mentions have none. Decoys use the same templates as later mentions but never
appear with a cue, so only the skip edges can distinguish them.
"""

import re
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linetally.llm.learning import bounded_sample
from linetally.llm.personal_patterns import Span
from linetally.llm.spans import SPANS_TYPE
from linetally.llm.tables import cast_id, text_or_empty
from linetally.llm.words import decode_texts

# First-mention templates by kind. Square brackets mark the PII span, # is a random digit, and
# {tail} is the last four digits of a number, which later mentions repeat.
_FIRST_MENTION_TEMPLATES = {
    "name": (
        *(f"{title}. [{{last}}] " for title in "Mr Mrs Ms Dr Prof Sr Sra".split()),
        *(
            f"{title} [{{last}}] "
            for title in "Herr Frau Monsieur Madame Señor Señora".split()
        ),
        *(f"{title}. [{{first}} {{last}}] " for title in "Mr Mrs Ms Dr".split()),
        "Dear [{first} {last}], ",
        "Dear [{last}], ",
        "my name is [{first} {last}]. ",
        "Name: [{first} {last}]\n",
        "Contact [{first} {last}] at ",
        "written by [{first} {last}] ",
        "signed by [{first} {last}]. ",
        "Kind regards,\n[{first} {last}]\n",
        "[{first} {last}] <{address}> ",
    ),
    "phone": (
        "call [###-###-{tail}] ",
        "call me on ([###) ###-{tail}]. ",
        "Phone: [### ### {tail}]\n",
        "Tel. [0## #### {tail}] ",
        "mobile [0##########] ",
        "fax [###.###.{tail}], ",
    ),
    "card": ("card ending in [{tail}] ", "card number [#### #### #### {tail}]. "),
}
_LATER_MENTION_TEMPLATES = {
    "name": (
        "[{last}] ",
        "[{last}], ",
        "[{last}]. ",
        "[{loud}] ",
        "[{quiet}] ",
        "[{last}s] ",
        "[{first} {last}] ",
    ),
    "phone": ("[{tail}] ",),
    "card": ("[{tail}] ", "[{tail}]. "),
}
_HARD_NEGATIVE_TEMPLATES = (
    "{first}. {last} ",
    "{first}. {last} {first}a ",
    "{first}: {last} {first}a\n",
    "{first} {last} {first}a, ",
    "{last} " * 6,
    "{loud}, {first}\n{last} ",
    "in 19## ",
    "on 20##-0#-1# ",
    "version #.#. ",
    "page ## ",
    "order ########## ",
    "################ ",
    "#,###.## ",
    "##:## ",
)
_SYLLABLES = """
    al ber ca do el fi gan ha is jo kel li mar no ov pe qui ros sen ta ul vi wen zo
""".split()
_SHORT_NAMES = "bo fu gu hu ji ko li lu ng oh qi wu xi xu yi yu".split()

_PASSAGE_CHARS = 1200


def generate_synthetic_examples(
    documents: DataFrame, count: int = 1500, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``(doc_id, text, spans)`` from up to ``count`` sampled documents."""
    sample = bounded_sample(documents.select(cast_id(), "text"), "doc_id", count, seed)
    passages = sample.select(
        F.substring(text_or_empty(), 1, _PASSAGE_CHARS).alias("text")
    )
    schema = StructType.fromDDL(f"doc_id bigint, text string, spans {SPANS_TYPE}")

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = sorted(text for batch in batches for text in decode_texts(batch))
        rng = Random(seed)
        examples = [
            _inject_mentions(rng.choice(texts or [""]), rng) for _ in range(count)
        ]
        yield pa.record_batch([range(count), *zip(*examples)], to_arrow_schema(schema))

    return passages.coalesce(1).mapInArrow(build_examples, schema)


def _inject_mentions(passage: str, rng: Random) -> tuple[str, list[Span]]:
    kind = rng.choice(["name", "name", *_FIRST_MENTION_TEMPLATES])
    subject, decoy = _generate_fake_identity(rng), _generate_fake_identity(rng)
    if rng.random() < 0.15:
        # Lowercase names also serve as a proxy for scripts without letter case.
        subject = {key: value.lower() for key, value in subject.items()}
    mentions = [rng.choice(_FIRST_MENTION_TEMPLATES[kind]).format(**subject)]
    if subject["last"] in mentions[0] or subject["tail"] in mentions[0]:
        later_templates = rng.choices(
            _LATER_MENTION_TEMPLATES[kind], k=rng.randrange(5)
        )
        mentions += [template.format(**subject) for template in later_templates]
    for template in rng.choices(_LATER_MENTION_TEMPLATES[kind], k=rng.randrange(5)):
        decoy_mention = re.sub(r"[][]", "", template.format(**decoy))
        mentions.insert(rng.randint(0, len(mentions)), decoy_mention)
    mentions += [
        template.format(**_generate_fake_identity(rng))
        for template in rng.sample(_HARD_NEGATIVE_TEMPLATES, 3)
    ]
    if rng.random() < 0.3:
        rng.shuffle(mentions)

    words = re.findall(r"\S+\s*", re.sub(r"[][#]", " ", passage) + " ")
    while len(words) < 4 * len(mentions):
        words.append(f"{_generate_fake_identity(rng)['last'].lower()} ")
    for position, mention in zip(
        sorted(rng.sample(range(len(words)), len(mentions))), mentions
    ):
        words[position] = mention + words[position]
    marked_text = re.sub("#", lambda _: rng.choice("0123456789"), "".join(words))

    text, spans = "", []
    for i, segment in enumerate(re.split(r"[][]", marked_text)):
        if i % 2:
            spans.append(Span(kind, len(text), len(text) + len(segment)))
        text += segment
    return text, spans


def _generate_fake_identity(rng: Random) -> dict[str, str]:
    first, last = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(2)
    )
    if rng.random() < 0.1:
        last = rng.choice(_SHORT_NAMES)
    return {
        "first": first.title(),
        "last": last.title(),
        "loud": last.upper(),
        "quiet": last,
        "address": f"{first}.{last}@example.org",
        "tail": f"{rng.randrange(10_000):04}",
    }
