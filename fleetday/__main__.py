import sys

from fleetday.cli import main

sys.exit(main())
