"""Source profiles: the constants that tie the reports to each publisher layout.

Everything a report needs to know about a publisher that is not code lives
here: where its pages are, which words mark a call, which markers start a
deadline, which paragraphs are boilerplate, and the labels that stand in for
missing values in each exported report.
"""

from __future__ import annotations

from dataclasses import dataclass

# Python's whitespace set (str.isspace), built by rule: 29 characters, including
# tab, no-break space and the Unicode space separators. Spark's trim() removes
# only U+0020, and regex \s misses the no-break space.
UNICODE_WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# Words that make an update title a call for papers (lower-cased substring match).
CFP_KEYWORDS = ("call for papers", "special issue", "cfp")

# Deadline markers. The watch-list report gates on the case-sensitive forms
# first and then locates the marker ignoring case.
SEED_DEADLINE_GATE = ("Submission Deadline:", "Submission deadline:")
SEED_DEADLINE_MARKERS = ("submission deadline:",)
# Markers read from an update teaser, then from an update detail page.
CARD_DEADLINE_MARKERS = ("submission deadline:", "submissions due:")
DETAIL_DEADLINE_MARKERS = ("submission deadline:", "submissions due:", "submission system closes:")
# A deadline runs to the end of its block; only this exact text ends it early.
DEADLINE_END = "Guest Editors:"

# Paragraphs dropped from scidirect summaries (case-sensitive substrings).
SCIDIRECT_BOILERPLATE = (
    "Guest editors:",
    "Guest Editors:",
    "Guest Editor:",
    "GUEST EDITOR",
    "Manuscript submission information",
    "Contact",
)
# Paragraph terms of link.sprhub summaries (case ignored): headings to skip and
# paragraphs to drop in the fallback.
SPRHUB_SUMMARY_TERMS = ("guest editor", "submission deadline", "section editor")

SUMMARY_BUDGET = 500
SPRHUB_LEAD_PARAGRAPHS = 3
SPRHUB_TRUNCATION_SUFFIX = "..."

# Markers of guest-editor lists in update teasers (case-sensitive).
GUEST_EDITOR_MARKERS = ("Guest Editors:", "Guest editors:")


@dataclass(frozen=True)
class Hosts:
    """Origins of the publisher sites the reports read."""

    sprhub: str = "https://link.sprhub.example"
    scidirect: str = "https://www.scidirect.example"
    compsoc: str = "https://www.compsoc.example"
    onlinelib: str = "https://onlinelib.example"
    bdpress: str = "https://www.bdpress.example"

    def sprhub_home_pattern(self) -> str:
        return "^" + _re_escape(self.sprhub) + "/journal/[0-9]+$"

    def sprhub_updates_pattern(self) -> str:
        return "^" + _re_escape(self.sprhub) + "/journal/[0-9]+/updates$"

    def sprhub_detail_pattern(self) -> str:
        return "^" + _re_escape(self.sprhub) + "/journal/[0-9]+/updates/[0-9]+$"

    def scidirect_detail_prefix(self) -> str:
        return self.scidirect + "/special-issue/"

    def bdpress_home_prefix(self) -> str:
        return self.bdpress + "/journals/"


HOSTS = Hosts()

# The polled journal home whose list of open special issues is tracked.
BDPRESS_POLLED_HOME = HOSTS.bdpress + "/journals/big-data"

# Id of the bdpress section that lists open special issues.
BDPRESS_SECTION_ID = "open+special+issues"


def _re_escape(text: str) -> str:
    return "".join("\\" + ch if ch in ".^$*+?()[]{}|\\" else ch for ch in text)


# Missing-value labels per report and column, as the exported sheets show them.
# A label records why a value is missing, so the reports keep a status column
# beside the value.
LABELS: dict[str, dict[str, tuple[str, ...]]] = {
    "springer_seed_cfps": {
        "journal": ("Nome do journal não encontrado",),
        "deadline": (
            "Não há prazo de submissão claramente definido",
            "Não há prazo de submissão",
        ),
    },
    "springer_search_cfps": {
        "deadline": (
            "Prazo não encontrado na descrição inicial",
            "Prazo não claramente definido",
        ),
        "summary": ("Resumo não disponível",),
    },
    "elsevier_cfps": {
        "title": ("Título não encontrado",),
        "journal": ("Revista não encontrada",),
        "deadline": ("Data não encontrada",),
        "link": ("Link não encontrado",),
        "summary": ("Resumo não encontrado", "Resumo não disponível", "Erro ao acessar o link"),
    },
    "ieee_cfps": {
        "call_type": ("No type",),
        "title": ("No title",),
        "link": ("No link",),
        "summary": ("No summary",),
        "deadline": ("No deadline",),
    },
    "wiley_issues": {
        "journal": ("Revista não encontrada",),
        "title": ("Título não encontrado",),
        "link": ("Link não encontrado",),
        "details": ("Data não encontrada",),
    },
    "bigdata_special_issues": {
        "deadline": ("No deadline",),
    },
}

# Export headers of each report, in column order: (column, header).
REPORT_HEADERS: dict[str, tuple[tuple[str, str], ...]] = {
    "springer_seed_cfps": (
        ("journal", "Journal"),
        ("title", "Special Issue Title"),
        ("link", "Link"),
        ("deadline", "Submission Deadline"),
    ),
    "springer_search_cfps": (
        ("journal", "Nome do Jornal"),
        ("journal_link", "Link do Jornal"),
        ("title", "Título do Update"),
        ("link", "Link do Update"),
        ("deadline", "Prazo de Submissão"),
        ("summary", "Resumo"),
    ),
    "elsevier_cfps": (
        ("title", "Título"),
        ("journal", "Revista"),
        ("deadline", "Submission Deadline"),
        ("link", "Link"),
        ("summary", "Resumo"),
    ),
    "ieee_cfps": (
        ("call_type", "Tipo"),
        ("title", "Título"),
        ("link", "Link"),
        ("summary", "Resumo"),
        ("deadline", "Deadline"),
    ),
    "wiley_issues": (
        ("journal", "Revista"),
        ("title", "Titulo"),
        ("link", "Link"),
        ("details", "detalhes"),
    ),
    "bigdata_special_issues": (
        ("title", "Title"),
        ("link", "Link"),
        ("deadline", "Deadline"),
    ),
}
