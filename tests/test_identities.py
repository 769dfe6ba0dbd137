import random

from tests.compare import assert_same_rows
from tokentrail.operators.identities import linked_identities


def brute_force(rows):
    components = []
    for email, account, machine in rows:
        if email:
            nodes = {
                (kind, v) for kind, v in zip("eam", (email, account, machine)) if v
            }
            overlapping = [component for component in components if component & nodes]
            components = [
                component for component in components if component not in overlapping
            ]
            components.append(nodes.union(*overlapping))
    for component in components:
        emails = [value for kind, value in component if kind == "e"]
        yield from ((email, min(emails), len(emails)) for email in emails)


def test_finds_connected_components_across_chains_hubs_and_random_links(make):
    rng = random.Random(3)
    chain = [
        (f"chain {n:03d}", f"account {n // 2}", f"machine {(n + 1) // 2}")
        for n in range(120)
    ]
    hub = [(f"hub {n}", None, "kiosk") for n in range(150)]
    random_links = [
        (f"u{rng.randrange(90)}", f"a{rng.randrange(200)}", f"m{rng.randrange(200)}")
        for _ in range(100)
    ]
    unlinked = [
        ("same value as account", "shared", ""),
        ("same value as machine", "", "shared"),
        ("nothing", None, None),
        ("", "shared", "shared"),
        (None, "shared", "shared"),
    ]
    rows = chain + hub + random_links + unlinked + unlinked
    events_df = make.frame(
        "user_email string, user_account_uuid string, user_serial string", rows
    )
    assert_same_rows(linked_identities(events_df), brute_force(rows))
