import sys

from formshift.cli import main

sys.exit(main())
