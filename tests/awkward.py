"""Generate small test tables with a high density of edge cases.

Values are drawn from short lists, so that keys collide, timestamps tie and fall exactly on boundaries, and one hot
product, domain, company and user each account for about a third of their tables. All data is synthetic, and the
malformed JSON is intentional.
"""

import json
import random
from datetime import date, datetime, timedelta

from tests.support import at_hour

PRODUCT_IDS = [0, -4, 2**40 + 1, *range(1, 298)]
COMPANY_IDS = [2**35, *range(1, 16)]
USER_IDS = [2**36, -3, *range(1, 24)]

VOTES = [None, -1, 0, 10, 50, 51, 60, 99, 100, 101, 130, 199, 200, 201, 260, 900]
NAMES = [
    None,
    "",
    "A$&B",
    "100% {link} %s $1 \\",
    "Größe 星帳",
    "ab",
    "Acme",
    "ACME Labs",
    "Acme-Lab 2",
    "Acmely",
]
HANDLES = [
    None,
    "",
    " ",
    "@",
    "ann",
    "Ann",
    "@ann",
    "@@ann",
    "bob",
    "zoë",
    "\uff5a",
    "\U0001d4b5",
    "{product}",
]
ROLES = [
    None,
    "Founder",
    " founder",
    "employee",
    "founder",
    "advisor",
    "board_member",
    *["past_investor"] * 6,
]
POSTERS = [
    None,
    "",
    "{}",
    "[1]",
    '{"id":"7"}',
    '{"id":1.5}',
    '{"id":0}',
    '{"id":2} x',
    '{"id":1}',
    '{ "id" : 2 }',
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "null",
    "[]",
    "<html>",
    '[{"id":1}]',
    '{"id":1',
    '{"id":1}}',
    '{"id":1} trailing',
    '{"id":1},{"id":2}',
    '{"id":2},null] junk',
    '{"id":2},{"_end":null}] junk',
    '{"id":1,"name":{"cut":',
    "{'id':1}",
    '{"id":"1"}',
    '{"id":1.5}',
    '{"id":0}',
    '{"id":null}',
    '{"error":{"id":1}}',
    '{"posts":[]}',
    '{"posts":"none"}',
    '{"posts":[{"id":1},{"id":',
]
HOSTLESS_URLS = [
    None,
    "",
    "null//null",
    "/landing",
    "site1.example",
    "http://",
    "http://user@",
    "http://:80",
    "1x://a",
]
SOCIAL_URLS = [
    None,
    "",
    "@ann",
    "https://social.example/",
    "https://social.example/ann",
    "http://www.social.example/ann/",
    "https://social.example/#!/bob/",
    "https://social.example/cy?lang=en",
    "https://Social.example/di",
    "https://https://social.example/social.example/e\nf",
]
EMAILS = [
    None,
    "",
    ";",
    "a@x.test",
    " A@X.test\r\n",
    "a@x.test;a@x.test;b@x",
    "a b@x",
    "@x",
    "a@@x",
    '"q"\n;',
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def skewed(self, values: list):
        return values[-1] if self.random.random() < 1 / 3 else self.pick(values)

    def sometimes(self, default, edge_cases=(None,), probability: float = 0.12):
        return self.pick(edge_cases) if self.random.random() < probability else default

    def instant(self) -> datetime:
        hours = self.pick(
            [-48, -47, -24, -23, -21, -20, -3, -1, 0, 0, 1, 2, 3, 4, 6, 7, 10, 13]
        )
        return at_hour(hours) + timedelta(
            microseconds=self.pick([0, 0, 0, -1, 1, 1_799_999_500])
        )

    def day(self) -> date:
        return date(2024, 3, self.pick([2, 9, 10, 11, 11, 12]))

    def redirect_url(self) -> str | None:
        return self.sometimes(f"https://feed.example/r/{self.skewed(list(range(25)))}")

    def site(self, company_id: int) -> str | None:
        templates = [
            "https://site{}.example",
            "http://www.site{}.example",
            "https://www.www.site{}.example",
        ]
        return self.sometimes(
            self.pick(templates[:2] * 4 + templates).format(company_id), HOSTLESS_URLS
        )

    def page(self, company_id: int) -> str | None:
        templates = [
            "https://site{}.example/a b?c=@d",
            "HTTP://u:p@q@WWW.Site{}.example:80#x",
            "ftp://a_b.site{}.example",
        ]
        return self.sometimes(
            self.pick(templates[:2] * 4 + templates).format(company_id), HOSTLESS_URLS
        )

    def listing(self) -> dict:
        return {
            "product_name": self.pick(NAMES),
            "tagline": self.pick(NAMES),
            "created_at": self.sometimes(self.instant()),
            "launch_day": self.sometimes(self.day()),
            "discussion_url": self.pick([None, "", "https://feed.example/p"]),
            "redirect_url": self.redirect_url(),
            "maker_inside": self.pick([None, "true", "false"]),
            "poster": self.skewed(POSTERS),
        }

    def counts(self) -> dict:
        return {
            "votes_count": self.skewed(VOTES[::-1] + [100]),
            "comments_count": self.pick([None, 0, 0, 3]),
        }

    def company(self, company_id: int) -> str:
        fields = {
            "id": self.sometimes(company_id, COMPANY_IDS),
            "name": self.pick(NAMES),
            "pitch": self.pick(NAMES),
        }
        return json.dumps(
            {
                "company_url": self.page(self.sometimes(company_id, COMPANY_IDS)),
                **fields,
            }
        )

    def post(self) -> dict | int | None:
        timestamps = [
            None,
            "soon",
            "2024-03-11T01:00:00",
            "2024-02-30T01:00:00Z",
            "2024-03-10T01:30:00.250-08:00",
        ]
        post = {
            "id": self.sometimes(self.skewed(PRODUCT_IDS), [None, "7", 1.5]),
            "name": self.pick(NAMES),
            "created_at": self.pick([*timestamps, self.instant().isoformat()]),
            "day": self.pick([None, "2024", "2024-13-01", "2024-03-10"]),
            "redirect_url": self.redirect_url(),
            "user": self.pick([None, "bob", {}, {"username": 'q"é', "id": 2**33}]),
            "votes_count": self.pick([*VOTES, "many"]),
        }
        return self.sometimes(post, [None, 5, json.dumps(post)])

    def response(self) -> dict:
        endpoint = self.pick(["posts", "slug", "company", "user", "user", "status"])
        company_id = self.skewed(COMPANY_IDS)
        user_id = self.skewed(USER_IDS)
        profile = {
            "id": self.sometimes(user_id, USER_IDS),
            "social_url": self.pick(SOCIAL_URLS),
        }
        request_key, body = {
            "posts": (
                self.sometimes(self.day(), ["today"]),
                json.dumps({"posts": [self.post() for _ in range(4)]}),
            ),
            "slug": (
                self.sometimes(f"c{company_id}", [""]),
                json.dumps({"id": company_id}),
            ),
            "company": (
                self.sometimes(company_id, [f"0{company_id}"]),
                self.company(company_id),
            ),
            "user": (user_id, f" {json.dumps(profile, indent=1)}\n"),
            "status": ("1", '{"id":1}'),
        }[endpoint]
        return {
            "endpoint": endpoint,
            "request_key": str(request_key),
            "body": self.sometimes(body, MALFORMED_BODIES, 0.25),
        }

    def lookup(self) -> dict:
        service = self.pick(["redirect", "shorten"] * 5 + ["expand"])
        target_url = self.sometimes(
            self.page(self.skewed(COMPANY_IDS)), [self.redirect_url()], 0.3
        )
        short_url = self.sometimes(
            f"https://s.example/$1{self.random.randrange(99)}", [None, ""]
        )
        request_url = self.redirect_url() or ""
        return {
            "service": service,
            "request_url": request_url,
            "target_url": target_url if service == "redirect" else short_url,
        }

    def search(self) -> dict:
        company_id = self.skewed(COMPANY_IDS)
        url = f"https://dir.example/c{company_id}"
        edge_cases = [
            None,
            f"{url}/jobs",
            f"{url}?x",
            "https://dir.example/",
            "c1",
            "chttps://dir.example/2",
            url * 2,
        ]
        hits = [
            self.sometimes({"link": self.sometimes(url, edge_cases, 0.4)})
            for _ in range(3)
        ]
        return {
            "search_text": self.site(company_id) or "",
            "hits": self.sometimes(hits, [None, []]),
        }

    def role(self) -> dict | None:
        person = self.sometimes(
            {"user_id": self.sometimes(self.skewed(USER_IDS), [None, 0])}
        )
        role_id = self.sometimes(self.random.randrange(-2, 50), [None, 0])
        return self.sometimes(
            {"role_id": role_id, "role_name": self.pick(ROLES), "person": person}
        )

    def role_list(self) -> dict:
        roles = [self.role() for _ in range(self.pick([1, 8, 20, 30]))]
        return {
            "company_id": self.skewed(COMPANY_IDS),
            "startup_roles": self.sometimes(roles, [None, []]),
        }

    def poll(self) -> dict:
        product_id = self.sometimes(self.skewed(PRODUCT_IDS))
        return {
            "feed_day": self.day(),
            "product_id": product_id,
            **self.listing(),
            **self.counts(),
        }

    def message(self, message_id: int) -> dict:
        return {
            "message_id": message_id,
            "product_id": self.sometimes(self.skewed(PRODUCT_IDS)),
            "tier": self.pick([None, 50, 100, 200]),
            "handle": self.pick(HANDLES),
            "message": ("hello", "hi", "", "hey", None)[message_id % 5],
            "send_at": self.sometimes(self.instant()),
            "sent_at": self.pick([None, self.instant()]),
        }

    def landed(self, num_rows: int, row_factory) -> list[dict]:
        rows = [
            {"seq": 2**33 + 7 * index, "observed_at": self.instant(), **row_factory()}
            for index in range(num_rows)
        ]
        rows += self.random.choices(rows, k=num_rows // 5)
        self.random.shuffle(rows)
        return rows

    def serial(self, num_rows: int, *choices: list) -> list[tuple]:
        return [
            (
                3 * index + 5,
                *(self.sometimes(self.skewed(values)) for values in choices),
            )
            for index in range(num_rows)
        ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    gen = _EdgeCaseGenerator(seed)
    sample = gen.random.sample
    return {
        "post_polls": gen.landed(2_500, gen.poll),
        "api_responses": gen.landed(500, gen.response),
        "link_lookups": gen.landed(200, gen.lookup),
        "searches": gen.landed(150, gen.search),
        "company_roles": gen.landed(80, gen.role_list),
        "signups": gen.landed(60, lambda: {"email": gen.pick(EMAILS)}),
        "products": [
            {
                "product_id": product_id,
                **gen.listing(),
                "product_url": gen.site(gen.skewed(COMPANY_IDS)),
                "url_attempted": gen.pick([True, False]),
            }
            for product_id in sample(PRODUCT_IDS, 220)
        ],
        "product_counts": [
            {"product_id": product_id, **gen.counts()}
            for product_id in sample(PRODUCT_IDS, 250)
        ],
        "companies": [
            (company_id, gen.sometimes(gen.company(company_id), MALFORMED_BODIES))
            for company_id in sample(COMPANY_IDS, 11)
        ],
        "product_links": gen.serial(300, PRODUCT_IDS, [None, None, 99, *COMPANY_IDS]),
        "stakeholders": gen.serial(90, COMPANY_IDS, USER_IDS, ["{}"], HANDLES),
        "notifications": gen.serial(300, PRODUCT_IDS, VOTES),
        "queued_messages": [gen.message(3 * index) for index in range(600)],
    }
