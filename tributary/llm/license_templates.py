"""Notices of common licences, as files and documents carry them, and the words that tell licences apart."""

from itertools import product

# Words in which licences with otherwise like notices differ. Numbers, which name versions, tell them apart too.
TELLING = frozenset("""apache mit mozilla general lesser affero nc sa nd noncommercial commercial sharealike alike
                       noderivatives noderivs derivative""".split())

# Family, its name in notices, and version.
GNU_LICENSES = [("GPL", "General", "1"), ("GPL", "General", "2"), ("GPL", "General", "3"), ("LGPL", "Library General", "2"),
                ("LGPL", "Lesser General", "2"), ("LGPL", "Lesser General", "2.1"), ("LGPL", "Lesser General", "3"), ("AGPL", "Affero General", "3")]

CC_VARIANTS = ("BY", "BY-SA", "BY-NC", "BY-NC-SA", "BY-ND", "BY-NC-ND")
CC_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic", "1.0": "Generic"}
CC_SPELLINGS = {"BY": ["Attribution"], "NC": ["NonCommercial", "Non-Commercial"], "SA": ["ShareAlike", "Share Alike"],
                "ND": ["NoDerivatives", "NoDerivs", "No Derivative Works"]}


def gnu_notices() -> list[tuple[str, str]]:
    found = []
    for family, name, version in GNU_LICENSES:
        license = f"{family}-{float(version)}"
        found += [(license, f"This work is licensed under the GNU {name} Public License, version {version}."),
                  (license, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
                            f"Public License as published by the Free Software Foundation, either version {version} of the License, or "
                            "(at your option) any later version.")]
    return found


def creative_commons_notices() -> list[tuple[str, str]]:
    found = []
    for (version, area), variant in product(CC_VERSIONS.items(), CC_VARIANTS):
        license = f"CC-{variant}-{version}"
        found.append((license, f"Licensed under CC {variant} {version}."))
        for parts in product(*(CC_SPELLINGS[part] for part in variant.split("-"))):
            found.append((license, f"This work is licensed under a Creative Commons {'-'.join(parts)} {version} {area} License."))
    return found


# Licence identifier and notice.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
                   "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    *gnu_notices(),
    *creative_commons_notices(),
]
