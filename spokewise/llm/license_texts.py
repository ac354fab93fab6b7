"""Wording of licences, by SPDX identifier (or a short name).

Names ending in `-text` stand for whole licence texts, those in `-notice` for short
mentions, and all others for the customary notice or the opening of the text.
"""

from __future__ import annotations

import re
from pathlib import Path

TEXT_DIR = Path(__file__).resolve().parent / "licenses"

NOTICES = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
           "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
           "persons to whom the Software is furnished to do so, subject to the following conditions:",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
                  "with the License. You may obtain a copy of the License at",
    "Apache-2.0-notice": "Licensed under the Apache License, Version 2.0.",
    "MPL-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use "
               "this file except in compliance with the License. You may obtain a copy of the License at",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
               "distributed with this file, You can obtain one at",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "Zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable "
            "for any damages arising from the use of this software. Permission is granted to anyone to use this software for any "
            "purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "Unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
                 "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
                 "purpose, commercial or non-commercial, and by any means.",
    # The opening that all BSD licences share; what follows tells them apart.
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met:",
    "all-rights-reserved": "All rights reserved.",
}

GNU = {"GPL-1.0": ("General", "1"), "GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "LGPL-2.0": ("Library General", "2"),
       "LGPL-2.1": ("Lesser General", "2.1"), "LGPL-3.0": ("Lesser General", "3"), "AGPL-3.0": ("Affero General", "3")}
RELEASED = {"MIT": "MIT", "ISC": "ISC", "BSD": "BSD", "BSD-2-Clause": "BSD 2-Clause", "BSD-3-Clause": "BSD 3-Clause", "MPL-2.0": "Mozilla Public",
            "BSL-1.0": "Boost Software", "Zlib": "zlib"}
COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
           "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
REACH = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def notices() -> dict[str, str]:
    """The customary notices, one for each version and variant."""
    out = dict(NOTICES)
    for name, (kind, version) in GNU.items():
        what = "library" if name.startswith("LGPL") else "program"
        stop = ":" if version == "3" else ";"
        out[name] = (f"This {what} is free software{stop} you can redistribute it and/or modify it under the terms of the GNU {kind} Public License "
                     f"as published by the Free Software Foundation{',' if version == '3' else ';'} either version {version} of the License, or (at your option) any later version.")
        out[f"{name}-notice"] = f"This work is licensed under the GNU {kind} Public License, version {version}."
    out |= {f"{name}-notice": f"Released under the {title} License." for name, title in RELEASED.items()}
    for short, title in COMMONS.items():
        for version, reach in REACH.items():
            out[f"CC-{short}-{version}"] = f"This work is licensed under a Creative Commons {title} {version} {reach} License."
            out[f"CC-{short}-{version}-notice"] = f"Licensed under CC {short} {version}."
    return out


def whole_texts() -> dict[str, str]:
    """Licence texts by name, and close relatives with the passages that tell them from those."""
    out = {p.stem: p.read_text() for p in sorted(TEXT_DIR.glob("*.txt"))}
    out["BSD-2-Clause"] = re.sub(r"3\. Neither.*?permission\.", "", out["BSD-3-Clause"], flags=re.DOTALL)
    network = ("13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of this License, if you "
               "modify the Program, your modified version must prominently offer all users interacting with it remotely through a computer network")
    affero = re.sub(r"13\. Use with the GNU Affero General Public License\.\s+Notwithstanding any other provision of this License,", network, out["GPL-3.0"])
    out["AGPL-3.0"] = re.sub(r"GNU\s+General\s+Public", "GNU Affero General Public", affero).replace("GNU GENERAL", "GNU AFFERO GENERAL")
    alike = out["CC-BY-SA-4.0"]
    free = re.sub(r"\n  (c\. BY-SA Compatible|g\. License Elements|b\. ShareAlike\.).*?(?=\n  [a-z]\. |\n\n\n|\nSection )", "", alike, flags=re.DOTALL)
    commercial = "NonCommercial means not primarily intended for or directed towards commercial advantage or monetary compensation."
    for short, title in COMMONS.items():
        text = (alike if short.endswith("SA") else free).replace("Attribution-ShareAlike", title)
        if "NC" in short:
            text = text.replace("Share means", f"{commercial} Share means").replace("in whole or in part;", "in whole or in part, for NonCommercial purposes only;")
        if short.endswith("ND"):
            text = text.replace("produce, reproduce, and Share Adapted Material", "produce and reproduce, but not Share, Adapted Material")
        out[f"CC-{short}-4.0"] = text
    return out


TEMPLATES = notices() | {f"{name}-text": text for name, text in whole_texts().items()}
