"""Labelled strings that teach what a random key looks like, and what an identifier does.

The samples are the same for every corpus, so a text gets the same verdict
wherever it stands.  Each distinct string occurs once.
"""

from __future__ import annotations

import random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

# The characters that keys, tokens and generated passwords are drawn from.
KEY_ALPHABETS = [
    ascii_lowercase,
    ascii_uppercase,
    ascii_letters,
    ascii_lowercase + digits,
    ascii_uppercase + digits,
    ascii_letters + digits,
    ascii_letters + digits + "+/",
    ascii_letters + digits + "_-",
    digits + "abcdef",
    digits + "ABCDEF",
]
KEYS_PER_ALPHABET = 1000
KEY_LENGTH = 32

# Common words of names in programs and addresses, in several languages.
WORDS = """
abend about above access account action active address affaires after again ahora ainsi alert
amount ancien anfang answer append arbeit archive archivo array article attribute aussage author
available average azienda backup balance base batch beaucoup bedrijf before begin beispiel
bereich bericht besonders bestellung between bild binary block board body book border branch
browser bucket buffer build button cache call cancel category center change channel chaque
character check child city ciudad class clean click client clock close cloud cluster code
collection color column command commande comment common company compare complete component
config connaissance connection conocimiento conoscenza contact container content context control
convert copy count country create cuenta current customer daily data database date debug decimal
default delete delivery depth desarrollo description desenvolvimento design detail device dialog
dictionary different directory disable display distance document domain download driver duration
durch dynamic edge edit eigenschaft einfach element email employee empresa empty enable encoding
engine enter entity entonces entreprise entry entwicklung environment ergebnis error event
example exception exchange execute existing expected export express extension external factory
failed family feature field file filter final find first flag float folder follow format forward
found frame free frequency from function future gallery game gebruiker general generate
geschichte geschiedenis gesellschaft gesetz gestion global gobierno gouvernement graph group
gruppe gruppo guide handle hash haupt header health height help heureux hidden high historia
history home hook host hour image import include index info initial input insert install
instance integer interface internal invalid item iterator join jour journal journaux json
keyboard keyword kunden label language large last lavoro layer layout leistung length lequel
level library light limit line link list listener load local location lock logger long lookup
maatschappij machine mail main manager map mapping market master match matrix maximum media
member memory mensaje menu merge message messaggio metadata method mieux minimum minute missing
mitarbeiter mobile mode model module monitor month mouse move mujer multiple nachricht name
native nazionale network never news next node normal notification nouveau nuevo null number
object offset oggetto onderwijs online open operation option order origin output ouvrage
override owner package page palabra panel parameter parent parse partition password path pattern
payment pays people percent performance period permission person personne phone picture pixel
place platform player plugin point policy politique pool popular port position post power prefix
previous price primary print private process product produit profile program progress project
property protocol provider public publish pueblo purchase quality quantity quelque query
question queue quick random range rate read recherche recht record recursive reference region
register release remote remove render repeat replace report repository request required reset
resource response result return review ricerca right role root round route rule runtime
samenwerking sample save scale schaft schedule schema schrift schule science scope score screen
script scroll search second section security select sequence serial server service servizio
session setting shape share shipping short sicherheit siempre signal siguiente simple single
size skip slice small social socket sort source space special speed sprache stack stadt standard
start state static statistics status step stop storage store stream street string structure
style subject submit success summary support sviluppo switch symbol system table target task
template terminal test text theme thread throw time timeout title today token tool topic total
trabajo trabalho tracking traffic transaction transfer transform travail tree trigger type
unique unit university unknown update upload user usuario utilisateur utility valid value
variable vector verbindung versicherung version verwaltung verzekering video view ville virtual
visible volume voyage wait warning water website week weight welcome werkzaamheden when where
while width window wirtschaft wissenschaft with without word work worker world wrapper write
year yesterday zeit zeitung zone zusammen
""".split()


def random_keys() -> list[str]:
    """Strings of independent characters, the same in every run."""
    draw = random.Random(7)
    return [
        "".join(draw.choices(alphabet, k=KEY_LENGTH))
        for alphabet in KEY_ALPHABETS
        for _ in range(KEYS_PER_ALPHABET)
    ]


def ordinary_identifiers() -> list[str]:
    """Words joined in the usual ways, dates, and runs of one character as in masks."""
    found = set()
    for k, word in enumerate(WORDS):
        name, constant = word.capitalize(), word.upper()
        found |= {word + word, name + name, f"{constant}_{constant}", f"{word}{k % 10}", f"{k % 100}-{word}"}
        found |= {f"{word}{mark}{word}" for mark in "_-/"}
    for year in range(1990, 2030):
        found |= {f"{year}/{month:02}/{year}-{month:02}_{year}{month:02}" for month in range(1, 13)}
    found |= {c * n for c in ascii_letters + digits for n in (16, 32, 64)}
    return sorted(found)
