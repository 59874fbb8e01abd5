"""Templates for standard licence names and notices.

Square brackets mark required key phrases. The first key phrase is used for the index lookup.
"""

from typing import NamedTuple


class Template(NamedTuple):
    label: str
    text: str
    # Score of a full match. Lower for a licence name alone, which may only be a mention.
    confidence: float = 1.0


def _build_name_templates(*labelled_names: tuple[str, str]) -> tuple[Template, ...]:
    return tuple(Template(label, f"[{name}]", 0.5) for label, name in labelled_names)


# Names of the four most common licence families.
FAMILY_NAMES = _build_name_templates(
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
)

# Names of other licences and specific versions.
OTHER_NAMES = _build_name_templates(
    ("agpl", "GNU Affero General Public License"),
    ("bsd", "BSD License"),
    ("bsl-1.0", "Boost Software License"),
    ("cc-by", "Creative Commons Attribution"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc0", "CC0 1.0"),
    ("epl", "Eclipse Public License"),
    ("lgpl", "GNU Lesser General Public License"),
    ("mpl", "Mozilla Public License"),
    ("rights-reserved", "All rights reserved"),
)

# Opening sentences of official licence notices, and common one-line statements.
NOTICES = (
    Template("apache-2.0", "Licensed under the [Apache License], [Version 2.0]"),
    Template(
        "apache-2.0",
        "You may obtain a copy of the License at http://www.[apache.org/licenses/LICENSE-2.0]",
    ),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    Template("cc-by-4.0", "Licensed under [CC BY 4.0]"),
    Template("cc-by-nc-4.0", "Licensed under [CC BY-NC 4.0]"),
    Template("cc-by-sa-4.0", "Licensed under [CC BY-SA 4.0]"),
    *(
        Template(f"gpl-{version}.0", text)
        for version in (2, 3)
        for text in (
            f"licensed under the [GNU General Public License], [version {version}]",
            "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the [GNU General Public License] as published by the Free Software "
            f"Foundation, either [version {version}] of the License",
        )
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    Template("mit", "Released under the [MIT License]"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "[without restriction]",
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], [v. 2.0]",
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)

TEMPLATES = FAMILY_NAMES + OTHER_NAMES + NOTICES
