from staymart.cli import main

main()
