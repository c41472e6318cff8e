"""Small edge-case input tables with many nulls, duplicates, ties and malformed values.

All data is synthetic, including the malformed JSON bodies.
"""

import json
from random import Random

from tests.support import timestamp_at

WORDS = """
    copy right Copyright copyrights infringed INFRINGING noninfringing court courts the of was ox
    oxen children child works work leaves leaf leave boxes ladies women gas gases axes song music
    record patent claim device 9th 2008 ex_parte café Été straße 法院 著作権 𝐚𝐛 𝐚𝐛𝐜 ﬁne didn't 3.50
""".split()
SEPARATORS = [" "] * 8 + [", ", ".\r\n", "-", " ", "́", ' "', "\\", "\f", " 🙂 ", "\r"]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "{}",
    "[]",
    "null",
    "7",
    '[{"html": "in a list"}]',
    '{"html": "cut off',
    '{"html": "one"} and more',
    '{"html": "one"}{"html": "two"}',
    "{'html': 'single quotes'}",
    '{"inner": {"plain_text": "too deep"}}',
    "<html>Bad Gateway</html>",
]
MODELS = [
    ("K30_alpha0.5_beta0.01", 30, "0.5", "0.01", timestamp_at(50)),
    ("K6_alphaasymmetric_beta0.1", 6, "asymmetric", "0.1", timestamp_at(30)),
    ("twin", 6, "symmetric", "symmetric", timestamp_at(40)),
    ("single", 1, "0.01", "0.1", timestamp_at(10)),
    ("foreign", 2, "0.1", "0.1", timestamp_at(10)),
    ("weightless", 3, "0.1", "0.5", timestamp_at(5)),
]


def make_edge_case_tables(seed: int) -> dict[str, list]:
    generator = _TestDataGenerator(seed)
    attempts = [generator.attempt(attempt_id) for attempt_id in range(300)]
    return {
        "search_pages": [
            generator.page(seq) for seq in generator.sample(range(900), 70)
        ],
        "search_hits": [
            {"hit_seq": seq} | generator.hit()
            for seq in generator.sample(range(900), 90)
        ],
        "fetch_attempts": attempts + generator.choices(attempts, k=30),
        "response_log": [
            (seq, generator.case_id(), generator.body()) for seq in range(0, 120, 3)
        ],
        "case_archive": [generator.archived(case_id) for case_id in range(-2, 120, 2)],
        "saved_models": MODELS,
        "topic_weights": generator.weights(),
        "topic_mixtures": [
            generator.mixture(case_id) for case_id in generator.sample(range(130), 100)
        ],
        "saved_searches": [generator.search(search_id) for search_id in range(60)],
        "noun_lexicon": [
            (lemma,)
            for lemma in "court child work work leaf leave box lady woman gas ga ax axe axis ox wa "
            "copyright Song".split()
        ],
        "noun_exceptions": [
            ("children", "child"),
            ("children", "child"),
            ("oxen", "ox"),
            ("axes", "axis"),
            ("axes", "axe"),
            ("boxes", "unlisted"),
        ],
        "stop_terms": [
            ("the", "english"),
            ("the", "english"),
            ("was", "english"),
            ("didn't", "english"),
            ("court", "english"),
            ("court", "legal"),
        ],
        "documents": [(doc_id, generator.text(), "en", None) for doc_id in range(30)],
        "pages": [(page_id, None, generator.markup()) for page_id in range(30)],
    }


class _TestDataGenerator(Random):
    def one(self, *values):
        return self.choice(values)

    def some(self, make_value, max_length: int):
        """Return None or a list of up to ``max_length`` values, some of which may be None."""
        values = [
            make_value() if self.random() < 0.9 else None
            for _ in range(self.randint(0, max_length))
        ]
        return self.one(None, *[values] * 6)

    def text(self):
        length = self.one(0, 1, 5, 9, 10, 30, 60, 170, 420)
        words = self.choices(self.sample(WORDS, self.one(6, 15, 45)), k=length)
        text = "".join(word + self.choice(SEPARATORS) for word in words)
        return self.one(None, " ", "NA", *[text] * 15)

    def markup(self):
        fragments = [
            "<p>",
            "</p>",
            "<a\nb>",
            "<",
            ">",
            "&amp;",
            "$1",
            " ",
            self.text() or "",
        ]
        return self.one(
            None, *["".join(self.choices(fragments, k=self.randint(0, 8)))] * 6
        )

    def body(self):
        fields = [
            "plain_text",
            "html",
            "html_lawbox",
            "html_columbia",
            "html_anon_2020",
        ]
        sampled_fields = self.sample(
            [*fields, "xml_harvard", "other"], self.randint(1, 4)
        )
        payload = {name: self.markup() for name in sampled_fields} | {
            "id": 5 + len(sampled_fields)
        }
        valid_json = json.dumps(payload, indent=self.one(None, 1))
        return self.one(
            valid_json,
            valid_json,
            '{"html": "one two 3 4 5"}',
            self.choice(MALFORMED_BODIES),
        )

    def case_id(self):
        return self.one(
            None, "", " 7", "7.0", "7", "7", *[str(self.randint(1, 40))] * 10
        )

    def attempt(self, attempt_id: int):
        status = self.one(200, 200, 404, 429, 502, 502, 502, 502, 502, None)
        return (
            attempt_id,
            self.case_id(),
            timestamp_at(self.randrange(0, 14_400, 900)),
            status,
            self.body(),
        )

    def hit(self):
        def random_word():
            return self.one(None, "", "a", "A", " a", "a; b", 'é, "q"\n')

        def random_flag():
            return self.one(None, True, False)

        def random_opinion():
            cites = self.some(lambda: 2**62 + self.randint(0, 9), 2)
            return {
                "snippet": random_word(),
                "per_curiam": random_flag(),
                "cites": cites,
            }

        score = self.one(
            None, {"relevance": self.one(None, 0, -3), "boosted": random_flag()}
        )
        meta = {
            "indexed_on": random_word(),
            "score": score,
            "areas": self.some(random_word, 2),
        }
        return {
            "cluster_id": self.one(None, 7, 7, 2**53 + 1, *[self.randint(1, 45)] * 8),
            "case_name": random_word(),
            "court_id": random_word(),
            "date_filed": random_word(),
            "cite_count": self.one(None, 0, 12),
            "published": random_flag(),
            "citations": self.some(random_word, 3),
            "meta": self.one(None, {}, meta, meta),
            "opinions": self.some(random_opinion, 3),
        }

    def page(self, seq: int):
        page_number = self.randint(0, 7)
        next_url = self.one(
            None, "", f"u{self.randint(0, 7)}", *[f"u{page_number + 1}"] * 9
        )
        return (
            seq,
            self.randint(1, 6),
            f"u{page_number}",
            next_url,
            timestamp_at(seq % 77),
            self.some(self.hit, 3),
        )

    def archived(self, case_id: int):
        date_filed = self.one(
            None, "", "NA", "1999", "2001-05-06", "2004-01-02", "05/06/2001", " 2001"
        )
        court_id = self.one(None, "", "a", "a", "A", "b")
        return (
            case_id,
            self.one("o", "o", "o", "O", "r", None),
            court_id,
            "# v.",
            date_filed,
            self.text(),
        )

    def mixture(self, case_id: int):
        label = self.one(MODELS[0][0], MODELS[1][0], MODELS[1][0], "weightless")
        return (
            case_id,
            label,
            self.some(lambda: self.one(0.0, 0.0, 0.125, 0.25, 0.375, 8.0), 9),
        )

    def search(self, search_id: int):
        def random_word():
            return self.one(
                None, "", "COPY", "copy", "right", "song", "music", "the", "été"
            )

        slop = self.one(None, -1, 0, 1, 2, 3, 9)
        prefix = self.one(None, "", "Cop", "ex_", "e_", "song", "m", "copyz")
        return (
            search_id,
            self.one(None, "o", "r"),
            random_word(),
            random_word(),
            random_word(),
            slop,
            prefix,
        )

    def weights(self):
        terms = [word.lower() for word in WORDS[24:]] + [
            "copy",
            "right",
            "child",
            "absent",
        ]

        def make_weights(label: str, num_topics: int, vocab: list[str]) -> list[tuple]:
            term_sets = [
                self.sample(vocab, min(len(vocab), self.one(2, 6, 24)))
                for _ in range(4)
            ]
            return [
                (label, topic_id, term, float(self.one(0, 1, 4, 4, 5, 16)))
                for topic_id in range(num_topics)
                for term in self.choice(term_sets)
            ]

        small_model_weights = make_weights(MODELS[1][0], 6, terms)
        return [
            *(row for row in make_weights(MODELS[0][0], 9, terms) if row[1] != 3),
            (MODELS[0][0], 3, "song", 0.0),
            *small_model_weights,
            *(("twin", *row[1:]) for row in small_model_weights),
            *make_weights("single", 1, terms),
            *make_weights("foreign", 2, ["unheard", "unseen"]),
            *make_weights("unlisted", 2, terms),
        ]
