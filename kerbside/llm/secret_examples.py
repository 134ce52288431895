"""Synthetic labelled findings for teams with no training data: fake credentials and hard negatives.

Every credential is randomly generated and only mimics the format of a real one.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from random import Random

from kerbside.llm.secret_patterns import LEARNED, Finding, find_candidates

_ALPHANUMERIC = string.ascii_letters + string.digits

# In the templates below, {alphabet:min-max} is a random string and {name} one of that name's templates.
_ALPHABETS = {
    "digits": string.digits,
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "lower": string.ascii_lowercase + string.digits,
    "upper": string.ascii_uppercase + string.digits,
    "mixed": _ALPHANUMERIC,
    "base64": _ALPHANUMERIC + "+/",
    "url": _ALPHANUMERIC + "-_",
    "typed": _ALPHANUMERIC + "!#$%&*?^~",
}
_VALUE_TEMPLATES = {
    "token": """
        ghp_{mixed:36-36}  glpat-{url:20-20}  npm_{mixed:36-36}  AIza{url:35-35}  ASIA{upper:16-16}
        sk-{mixed:32-48}  sk_live_{mixed:24-32}  xoxb-{digits:10-13}-{digits:10-13}-{mixed:24-24}
        eyJ{url:17-33}.eyJ{url:20-60}.{url:43-43}  {mixed:20-64}  {base64:40-64}  {base64:22-42}==
        {url:24-48}  {lower:24-40}  {upper:24-40}  {HEX:32-64}
        """.split(),
    "password": "{typed:8-20}  {mixed:8-24}  {Word}{digits:2-4}!  {token}".split(),
    "placeholder": """
        ${{WORD}_{WORD}}  ${WORD}  <{word}-{word}>  YOUR_{WORD}_HERE  xxxxxxxx  ********  [REDACTED]
        os.environ.get(  self.{word}  get_{word}()  {word}.{word}
        {word}  {word}{word}  {word}{Word}
        """.split(),
    "harmless": """
        {digits:16-24}  0.{digits:15-17}  {digits:4-4}-{digits:4-4}-{digits:4-4}-{digits:4-4}
        +{digits:1-2}-{digits:3-3}-{digits:9-9}
        20{digits:2-2}-{digits:2-2}-{digits:2-2}T{digits:6-6}
        {hex:8-8}-{hex:4-4}-{hex:4-4}-{hex:4-4}-{hex:12-12}
        {word}{Word}{Word}{Word}  {Word}{Word}{Word}{digits:0-2}  {WORD}_{WORD}_{digits:1-3}
        {word}_{word}_{word}_{digits:1-4}  {word}-{word}-{word}-{digits:2-4}
        /{word}/{word}{digits:1-2}/{word}.{word}  {word}-{word}-{digits:1-2}.{digits:1-2}.tar.gz
        https://{word}.example/{word}/{digits:1-8}/{word}-{word}
        {word}{digits:1-2}.{word}.{word}.org
        {word}{word}.{digits:1-4}@{word}{digits:0-2}.{word}.com
        {WORD}{WORD}.{digits:1-4}@{WORD}{digits:0-2}.{WORD}.COM
        """.split(),
    "key": (
        "pwd pass db_pass access_key private_key auth credentials secret_key SECRET_ACCESS_KEY "
        "{word}_key {WORD}_KEY {word}Key X-Auth-Key"
    ).split(),
    "named": ("{key}=", "{key} = ", "{key}: ", '{key} = "', "{key}='", '"{key}": "'),
    "loose": ("", "", "", "\n", '"', "(", "{word}=", "{word}: "),
    "closing": ("", "", "", "\n", '"', "'", ",", ";", ")"),
}

# Each entry is (prefix, value, suffix, is_secret).
_CONTEXT_TEMPLATES = (
    ("{loose}", "{token}", "{closing}", True),
    ("{loose}", "{token}", "{closing}", True),
    ("Authorization: Bearer ", "{token}", "{closing}", True),
    ("{named}", "{password}", "{closing}", True),
    ("{word}://{word}:", "{password}", "@{word}.example/{word}", True),
    ("{loose}", "{harmless}", "{closing}", False),
    ("{loose}", "{harmless}", "{closing}", False),
    ("", "{harmless}", "", False),
    ("{named}", "{placeholder}", "{closing}", False),
    ("{word}://{word}:", "{placeholder}", "@{word}.example/{word}", False),
)

_PLAIN_WORDS = (
    "account backup client config data event example file handler index key local mail manager "
    "name password report request server service string table test token update user value"
).split()
_PLACEHOLDER_PATTERN = re.compile(r"\{(\w+)(?::(\d+)-(\d+))?\}")


def generate_seed_findings(
    excerpts: Sequence[str], count: int
) -> Iterator[tuple[str, str, str, bool]]:
    """Yield base pattern matches in ``excerpts``, then about ``count`` synthetic findings in context."""
    rng = Random(0)
    corpus_words = re.findall("[a-z]{3,16}", " ".join(excerpts)) or _PLAIN_WORDS
    case_transforms = {"word": str.lower, "Word": str.title, "WORD": str.upper}

    def expand_placeholder(match: re.Match) -> str:
        name, min_length, max_length = match.groups()
        if name in case_transforms:
            return case_transforms[name](
                rng.choice(rng.choice([corpus_words, _PLAIN_WORDS]))
            )
        if name in _VALUE_TEMPLATES:
            return _PLACEHOLDER_PATTERN.sub(
                expand_placeholder, rng.choice(_VALUE_TEMPLATES[name])
            )
        return "".join(
            rng.choices(
                _ALPHABETS[name], k=rng.randint(int(min_length), int(max_length))
            )
        )

    for text in excerpts:
        yield from (
            (*Finding.at(text, s), True)
            for s in find_candidates(text)
            if s.kind != LEARNED
        )
    for _ in range(count):
        *templates, is_secret = rng.choice(_CONTEXT_TEMPLATES)
        prefix, value, suffix = (
            _PLACEHOLDER_PATTERN.sub(expand_placeholder, template)
            for template in templates
        )
        excerpt = rng.choice(excerpts or [""])
        insert_pos = rng.randint(0, len(excerpt))
        before = f"{excerpt[:insert_pos][-40:]} {prefix}"
        text = f"{before}{value}{suffix} {excerpt[insert_pos:][:40]}"
        for span in find_candidates(text):
            if span.start < len(before) + len(value) and span.end > len(before):
                yield *Finding.at(text, span), is_secret
