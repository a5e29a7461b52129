"""Training data for the licence classifier: names and boilerplate sentences of common public licences."""

UNKNOWN, PROPRIETARY = "unknown", "proprietary"

# Common names of the licences in each family.
LICENSE_NAMES = {
    "agpl": ("GNU Affero General Public License", "Affero GPL", "AGPL", "AGPLv3"),
    "apache": ("Apache License", "Apache Software License", "Apache 2.0"),
    "bsd": ("BSD License", "BSD 2-Clause", "BSD 3-Clause", "BSD-style license"),
    "cc-by": ("CC BY", "Creative Commons Attribution"),
    "cc-by-nc": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
    ),
    "cc-by-nd": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "epl": ("Eclipse Public License", "EPL 2.0"),
    "gfdl": ("GNU Free Documentation License", "GFDL"),
    "gpl": ("GNU General Public License", "GNU GPL", "GPL", "GPLv2", "GPLv3"),
    "isc": ("ISC License",),
    "lgpl": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "LGPL",
    ),
    "mit": ("MIT License", "Expat License"),
    "mpl": ("Mozilla Public License", "MPL 2.0"),
    "public-domain": ("CC0", "Unlicense", "Public Domain Dedication"),
}

# Boilerplate from licence texts and standard headers that identifies a family without using any name listed above.
LICENSE_SENTENCES = {
    "apache": (
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an AS IS BASIS",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        "SPDX-License-Identifier: ISC",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software",
        "SPDX-License-Identifier: MIT",
        "Licensed under MIT",
    ),
    PROPRIETARY: (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
        "Proprietary and confidential",
        "No part of this publication may be reproduced without prior written permission",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
    ),
}

# Format strings that turn a licence name into a notice.
NOTICE_FORMATS = (
    "Licensed under the {}, Version 2.0; you may not use this file except in compliance with the License",
    "Licensed under {} 4.0",
    "Released under the {}",
    "This work is licensed under the {}, version 3",
    "Distributed under the terms of the {}",
    "Text is available under a {} International license",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published "
    "by the Free Software Foundation",
    "Use of this source code is governed by a {} that can be found in the LICENSE file",
    "Copyright the authors. All rights reserved. Licensed under the {}",
    "SPDX-License-Identifier: {}",
    "License: {}",
    "{} 1.0",
)

# Placeholder names for licences outside the families above.
UNKNOWN_LICENSE_NAMES = (
    "Example License",
    "Example Public License",
    "Example Software License",
)

# Sentences that use licence vocabulary but are not licence notices.
HARD_NEGATIVES = (
    "She studied at MIT and later got a pilot license",
    "The Apache server was released in a new version",
    "The general public has a right to free documentation",
    "A gnu is a large antelope",
    "All seats in the library are reserved",
    "Human rights apply to all",
    "The eclipse drew a large public",
    "The creative work of the House of Commons",
    "Permission was granted to use the source",
    "Mozilla published the code of its software",
    "Send a copy by mail or cc the authors",
    "The domain is available to the public",
    "Alle kommen mit der Bahn",
    "Todos los días",
)

# Words too common to be features on their own.
STOP_WORDS = (
    "a",
    "an",
    "and",
    "any",
    "are",
    "as",
    "be",
    "by",
    "for",
    "in",
    "is",
    "it",
    "los",
    "of",
    "on",
    "or",
    "that",
    "the",
    "this",
    "to",
    "with",
    "you",
)


def templates() -> list[tuple[str, str]]:
    """Return ``(family, text)`` for each licence name and boilerplate sentence used to confirm predictions."""
    return [
        (family, text)
        for mapping in (LICENSE_NAMES, LICENSE_SENTENCES)
        for family, texts in mapping.items()
        for text in texts
    ]


def labelled_paragraphs() -> list[tuple[str, str]]:
    """Return ``(family, text)`` training examples, oversampling sentences to roughly balance them with names."""
    names = [
        (family, name)
        for family, texts in {**LICENSE_NAMES, UNKNOWN: UNKNOWN_LICENSE_NAMES}.items()
        for name in texts
    ]
    sentences = [
        (family, text)
        for family, texts in {**LICENSE_SENTENCES, UNKNOWN: HARD_NEGATIVES}.items()
        for text in texts
    ]
    return [
        (family, fmt.format(name)) for family, name in names for fmt in NOTICE_FORMATS
    ] + 6 * sentences
