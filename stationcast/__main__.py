from stationcast.cli import main

raise SystemExit(main())
