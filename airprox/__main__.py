from airprox.cli import main

main()
