SELECT line FROM pessoa
